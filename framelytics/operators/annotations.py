"""Parse ground-truth annotations: one text file per image, one ``cls cx cy w h`` line per object.

Centre and size are normalised to the image dimensions. ``X.txt`` annotates ``X.jpg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from framelytics.functions import Sql
from framelytics.schemas import FRAME_SIZE
from framelytics.sources.folders import LABEL_SUFFIX, IMAGE_SUFFIX

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_LINE_PATTERN = rf"\A[ \t]*\d{{1,9}}(?:[ \t]+{_NUMBER_PATTERN}){{4}}[ \t]*\z"


def _annotation_files(label_files: DataFrame) -> DataFrame:
    return label_files.filter(f"endswith(file_path, '{LABEL_SUFFIX}')").selectExpr(
        "file_path",
        f"concat(left(file_path, length(file_path) - {len(LABEL_SUFFIX)}), '{IMAGE_SUFFIX}') AS filename",
        r"split(replace(content, '\r\n', '\n'), '\n') AS lines",
    )


def _parse_numbers(line: Sql) -> Sql:
    """Parse a line into an array of five numbers, or null if it is malformed."""
    fields = rf"regexp_extract_all({line}, r'[^ \t]+', 0)"
    return f"if({line} RLIKE r'{_LINE_PATTERN}', CAST({fields} AS array<double>), NULL)"


def _in_range(numbers: Sql) -> Sql:
    _, cx, cy, w, h = (f"{numbers}[{i}]" for i in range(5))
    return f"(least({cx}, {cy}) >= 0 AND least({w}, {h}) > 0 AND greatest({cx}, {cy}, {w}, {h}) <= 1)"


def _pixel_box(numbers: Sql) -> dict[str, Sql]:
    """Convert a box to its top-left corner and size in pixels of a normalised frame, as in the fact table."""
    _, cx, cy, w, h = (f"{numbers}[{i}]" for i in range(5))
    fractions = {
        "bbox_x": f"({cx} - {w} / 2)",
        "bbox_y": f"({cy} - {h} / 2)",
        "bbox_w": w,
        "bbox_h": h,
    }
    return {name: f"{FRAME_SIZE} * {fraction}" for name, fraction in fractions.items()}


def parse_annotation_lines(label_files: DataFrame) -> DataFrame:
    """Parse each non-blank line into a row with its box. ``reason`` is 'malformed', 'out_of_range' or null."""
    reason = f"CASE WHEN numbers IS NULL THEN 'malformed' WHEN NOT {_in_range('numbers')} THEN 'out_of_range' END"
    return (
        _annotation_files(label_files)
        .selectExpr(
            "file_path", "filename", "posexplode_outer(lines) AS (position, line)"
        )
        .filter(r"btrim(line, ' \t') != ''")
        # Wrap the parse in a generator so that downstream filters do not re-evaluate it.
        .selectExpr("*", f"explode(array({_parse_numbers('line')})) AS numbers")
        .selectExpr(
            "file_path",
            "filename",
            "position + 1 AS line_no",
            "line",
            "bigint(numbers[0]) AS cls",
            *(f"{value} AS {name}" for name, value in _pixel_box("numbers").items()),
            f"{reason} AS reason",
        )
    )


def annotations_by_picture(label_files: DataFrame) -> DataFrame:
    """Return one row per annotated ``filename``, with its valid lines in the ``annotations`` array."""
    x, y, width, height = _pixel_box("it.numbers").values()
    parsed = f"transform(lines, (line, i) -> struct(i + 1 AS line_no, {_parse_numbers('line')} AS numbers))"
    annotations = f"""transform(
        filter({parsed}, it -> {_in_range("it.numbers")}),
        it -> struct(it.line_no AS line_no, bigint(it.numbers[0]) AS cls, {width} AS width, {height} AS height,
                     {x} AS x1, {y} AS y1, {x} + {width} AS x2, {y} + {height} AS y2))"""
    return _annotation_files(label_files).selectExpr(
        "filename", f"{annotations} AS annotations"
    )
