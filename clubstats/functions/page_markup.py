"""Extract header text and table cells from the HTML of a leaderboard page.

This module only handles the tag structure. Cleaning, classification and type casting happen in Spark.
"""

from html.parser import HTMLParser

# Tag and CSS class of each header element, and the classes that identify the leaderboard table.
HEADER_ELEMENTS = {
    "club_header": ("h1", "mb-sm"),
    "club_activity_type": ("span", "app-icon-wrapper"),
    "club_location_text": ("div", "location"),
    "empty_marker": ("h4", "empty-results"),
}
LEADERBOARD_CLASSES = {"dense", "striped", "sortable"}
_TRACKED_TAGS = {
    "pre",
    "table",
    "tr",
    "th",
    "td",
    "a",
    *(tag for tag, _ in HEADER_ELEMENTS.values()),
}

PAGE_SCHEMA = f"""
    {", ".join(f"{name} string" for name in HEADER_ELEMENTS)},
    notices array<string>,
    board_complete boolean,
    headings array<string>,
    rows array<array<struct<text: string, href: string>>>
"""


def parse_page(html: str | None, cells: bool = True) -> dict:
    """Parse a page into a dict matching ``PAGE_SCHEMA``. Truncated HTML returns a partial result.

    If ``cells`` is false, cells are skipped and the table is only checked for completeness.
    """
    parser = _PageParser(cells)
    parser.feed(html or "")
    parser.close()
    return {
        **{
            name: "".join(parser.headers[name]) if name in parser.headers else None
            for name in HEADER_ELEMENTS
        },
        "notices": ["".join(fragments) for fragments in parser.notices],
        "board_complete": parser.board_complete,
        "headings": ["".join(cell["text"]) for cell in parser.headings],
        "rows": [
            [{**cell, "text": "".join(cell["text"])} for cell in row]
            for row in parser.rows
            if row
        ],
    }


class _PageParser(HTMLParser):
    def __init__(self, cells: bool) -> None:
        super().__init__()
        self._wants_cells = cells
        self.headers: dict[str, list[str]] = {}
        self.notices: list[list[str]] = []
        self.headings: list[dict] = []
        self.rows: list[list[dict]] = [[]]
        self.board_complete = False
        self._depth: dict[str, int] = {}
        self._open_texts: list[tuple[str, int, list[str]]] = []
        self._board_depth: int | None = None
        self._cell: dict | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _TRACKED_TAGS:
            return
        depth = self._depth[tag] = self._depth.get(tag, 0) + 1
        attributes = dict(reversed(attrs))
        classes = (attributes.get("class") or "").split()
        for name, (header_tag, header_class) in HEADER_ELEMENTS.items():
            if (
                tag == header_tag
                and header_class in classes
                and name not in self.headers
            ):
                self._open_texts.append((tag, depth, self.headers.setdefault(name, [])))
        if tag == "pre":
            self.notices.append([])
            self._open_texts.append((tag, depth, self.notices[-1]))
        elif (
            tag == "table"
            and self._board_depth is None
            and LEADERBOARD_CLASSES.issubset(classes)
        ):
            self._board_depth = depth
        elif self._wants_cells and self._in_board():
            self._start_in_board(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th", "tr", "table") and self._in_board():
            self._cell = None
            self.board_complete = tag == "table"
        depth = self._depth.get(tag, 0)
        if self._open_texts:
            self._open_texts = [
                entry for entry in self._open_texts if entry[:2] != (tag, depth)
            ]
        self._depth[tag] = max(depth - 1, 0)

    def handle_data(self, data: str) -> None:
        for _, _, fragments in self._open_texts:
            fragments.append(data)
        if self._cell and self._in_board():
            self._cell["text"].append(data)

    def _in_board(self) -> bool:
        """Check whether the parser is inside the leaderboard table, excluding nested tables."""
        return (
            not self.board_complete and self._depth.get("table", 0) == self._board_depth
        )

    def _start_in_board(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "tr":
            self._cell = None
            self.rows.append([])
        elif tag in ("td", "th"):
            self._cell = {"text": [], "href": None}
            (self.rows[-1] if tag == "td" else self.headings).append(self._cell)
        elif tag == "a" and self._cell and self._cell["href"] is None:
            self._cell["href"] = attributes.get("href")
