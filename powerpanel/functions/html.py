"""Daily report files as cell grids, built from regex and array expressions.

A report is an HTML page with one flat ``<table>``. The first table becomes
``array<array<string>>``: one inner array per ``<tr>``, one string per
``<td>``/``<th>``, with inner tags removed, entities decoded and edge white
space trimmed. Everything runs per file inside the JVM; no file is shipped
to Python.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from powerpanel.functions.text import strip_edges, to_measure

# Day, month and two-digit year in a report's file name, e.g. 01.06.25_NLDC_PSP.
REPORT_NAME_PATTERN = r"(\d{2})\.(\d{2})\.(\d{2})_NLDC_PSP"
HEADER_ANCHOR = "state"

# A character reference by name or number, other text without "&", or a lone "&".
_REFERENCE = r"(&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});|[^&]+|&)"

_TABLE_OPEN = r"(?i)<table[\s>]"
_ROW = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|$)"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|</tr\s*>|$)"
_SPAN = r"(?is)<t[dh]\b[^>]*\b(colspan|rowspan)\b"

# Field order and keywords used to map header cells to measures: each field
# takes the leftmost header not yet taken that contains all its keywords.
COLUMN_KEYWORDS = [("energy_met_mu", ("energy", "met")), ("energy_shortage_mu", ("energy", "shortage")),
                   ("peak_met_mw", ("demand", "met")), ("peak_shortage_mw", ("shortage",))]


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def report_date_from_name(name: Column) -> Column:
    """Date named by DD.MM.YY_NLDC_PSP (year 2000 + YY); NULL for no match or an impossible day."""
    parts = [F.regexp_extract(name, REPORT_NAME_PATTERN, i) for i in (1, 2, 3)]
    text = F.concat(F.lit("20"), parts[2], F.lit("-"), parts[1], F.lit("-"), parts[0])
    return F.when(name.rlike(REPORT_NAME_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def decode_entities(text: Column) -> Column:
    """``text`` with every character reference of HTML, by name or number, as its character. Unknown ones stay."""
    names = F.create_map(*[F.lit(part) for name, char in html5.items() if name.endswith(";") for part in (name[:-1], char)])

    def decode(piece: Column) -> Column:
        body = F.substr(piece, F.lit(2), F.length(piece) - 2)
        number = F.when(body.rlike("^#[xX]"), F.conv(F.substr(body, F.lit(3)), 16, 10)).otherwise(F.substr(body, F.lit(2))).cast("int")
        # U+FFFD stands for numbers that are no character.
        valid = F.when(number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF), number).otherwise(0xFFFD)
        char = F.decode(F.unhex(F.lpad(F.hex(valid), 8, "0")), "UTF-32")
        return (F.when(~piece.startswith("&") | (F.length(piece) == 1), piece).when(body.startswith("#"), char)
                .otherwise(F.coalesce(F.try_element_at(names, body), piece)))

    pieces = F.transform(F.regexp_extract_all(text, F.lit(_REFERENCE), 1), decode)
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def clean_cell(raw: Column) -> Column:
    return strip_edges(decode_entities(F.regexp_replace(raw, r"<[^>]*>", "")))


def utf8_text(content: Column) -> Column:
    """Content as a string when it is valid UTF-8, else NULL (binary workbooks, PDFs)."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def first_table(text: Column) -> Column:
    """Source of the first ``<table>`` up to its first closing tag (NULL without a table)."""
    start = F.regexp_instr(text, F.lit(_TABLE_OPEN))
    body = F.when(start > 0, F.substr(text, start))
    close = F.locate("</table", F.lower(body))
    return F.when(close > 0, F.substr(body, F.lit(1), close - 1)).otherwise(body)


def has_nested_table(table: Column) -> Column:
    return F.substr(table, F.lit(2)).rlike(_TABLE_OPEN)


def has_merged_cells(table: Column) -> Column:
    return table.rlike(_SPAN)


def cell_grid(table: Column) -> Column:
    rows = F.regexp_extract_all(table, F.lit(_ROW), 1)
    return F.transform(rows, lambda row: F.transform(F.regexp_extract_all(row, F.lit(_CELL), 1), clean_cell))


def header_position(grid: Column) -> Column:
    """1-based row of the first row with a cell equal, ignoring case, to the anchor; 0 when none."""
    return F.array_position(F.transform(grid, lambda r: F.exists(r, lambda c: F.lower(c) == HEADER_ANCHOR)), True)


def _matcher(keywords, taken):
    def matches(c, i):
        cond = F.lit(True)
        for kw in keywords:
            cond = cond & c.contains(kw)
        for t in taken:
            cond = cond & (i + 1 != t)
        return cond
    return matches


def column_positions(header: Column) -> list[tuple[str, Column]]:
    """Expressions giving the 1-based header position of each measure field (0 when unmatched).

    Fields are matched in order; each expression refers to the earlier
    fields' positions by column name, so callers add them one at a time with
    ``withColumn`` and no expression is repeated inside another.
    """
    lowered = F.transform(header, F.lower)
    taken: list[Column] = []
    out = []
    for field, keywords in COLUMN_KEYWORDS:
        pos = F.coalesce(F.array_position(F.transform(lowered, _matcher(keywords, tuple(taken))), True), F.lit(0))
        out.append((f"_pos_{field}", pos))
        taken.append(F.col(f"_pos_{field}"))
    return out


def data_rows(df, grid: str, header_pos: str, keep: list[str]):
    """One row per table row below the header: ``keep`` columns, ``pos`` and the name and four measures.

    The grid is exploded with ``posexplode`` so each table row becomes a row
    of its own, carrying only the header row as a plain column. Cells are
    then picked by the header's positions per row, which keeps the work
    linear in the size of a file. Rows whose name is NULL, empty, 'nan' in
    any case or exactly 'None' are dropped.
    """
    g, h = F.col(grid), F.col(header_pos)
    rows = df.select(*keep, h.alias("_hdr"), F.get(g, h - 1).alias("_header"),
                     F.posexplode(g).alias("_i", "_cells"))
    rows = rows.filter(F.col("_i") >= F.col("_hdr"))
    rows = rows.withColumn("_name_col", F.array_position(F.transform(F.col("_header"),
                                                                     lambda c: F.lower(c) == HEADER_ANCHOR), True))
    for name, expr in column_positions(F.col("_header")):
        rows = rows.withColumn(name, expr)
    name = F.get(F.col("_cells"), F.col("_name_col") - 1)
    measures = []
    for field, _ in COLUMN_KEYWORDS:
        pos = F.col(f"_pos_{field}")
        measures.append(F.when(pos > 0, to_measure(F.get(F.col("_cells"), pos - 1))).alias(field))
    out = rows.select(*keep, (F.col("_i") + 1).alias("pos"), name.alias("name"), *measures)
    return out.filter(~F.col("name").isin("", "None") & (F.lower(F.col("name")) != "nan"))
