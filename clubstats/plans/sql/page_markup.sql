-- Each leaderboard page without comments, and the markup of its leaderboard table.
-- Patterns are enough here because the sample pages come from one template.
SELECT page_id, url, captured_at,
    regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS markup,
    regexp_extract(markup, '(?s)<table[^>]*dense striped sortable.*?</table>') AS board
FROM raw_page
