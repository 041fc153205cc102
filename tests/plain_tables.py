"""A slow, independent reference parser for HTML tables, built on the standard library's tokenizer."""

from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class OpenTable:
    number: int
    parent: int | None
    sections: dict[str, list] = field(default_factory=lambda: {"head": [], "body": []})
    section: str = "body"
    cell: dict | None = None


def expand_to_grid(rows: list[list[dict]], min_width: int) -> list[list[dict]]:
    grid = [{} for _ in rows]
    for start_row, cells in enumerate(rows):
        for cell in cells:
            start_column = next(
                column for column in range(1000) if column not in grid[start_row]
            )
            for row in grid[start_row : start_row + int(cell.get("rowspan", 1))]:
                row |= dict.fromkeys(
                    range(start_column, start_column + int(cell.get("colspan", 1))),
                    cell,
                )
    return [
        [row.get(column, {}) for column in range(max([min_width - 1, *row]) + 1)]
        for row in grid
    ]


def get_cell_texts(cells: list[dict]) -> list[str | None]:
    return [" ".join(cell.get("text", "").split()) or None for cell in cells]


class ReferenceTableParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.tables, self.open = [], []
        self.feed(html)

    def open_cells(self) -> list[dict]:
        return [table.cell for table in self.open if table.cell]

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(
                OpenTable(len(self.tables), self.open[-1].number if self.open else None)
            )
            self.open.append(self.tables[-1])
        for table in self.open[-1:]:
            if tag in ("thead", "tbody", "tfoot"):
                table.section, table.cell = "head" if tag == "thead" else "body", None
            if tag == "tr":
                table.sections[table.section].append([])
                table.cell = None
            if tag in ("td", "th"):
                table.cell = {
                    "text": "",
                    **dict(attrs),
                    **({"link": None} if tag == "th" else {}),
                }
                table.sections[table.section][-1].append(table.cell)
        for cell in self.open_cells() if tag == "a" else ():
            cell.setdefault("link", dict(attrs).get("href"))

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "thead"):
            self.open[-1].cell = None
        if tag == "thead":
            self.open[-1].section = "body"
        if tag == "table":
            self.open.pop()

    def handle_data(self, data):
        for cell in self.open_cells():
            cell["text"] += data

    def rows(self):
        """Yield the table number, row number, parent table, header, cell texts and links for each body row."""
        for table in self.tables:
            names = get_cell_texts([[], *expand_to_grid(table.sections["head"], 0)][-1])
            duplicate_suffixes = [
                names[:column].count(name) if name else 0
                for column, name in enumerate(names)
            ]
            header = [
                f"{name}.{suffix}" if suffix else name
                for name, suffix in zip(names, duplicate_suffixes)
            ]
            for row_no, cells in enumerate(
                expand_to_grid(table.sections["body"], len(header))
            ):
                yield table.number, row_no, table.parent, header, get_cell_texts(
                    cells
                ), [cell.get("link") for cell in cells]
