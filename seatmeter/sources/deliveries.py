"""Parse delivered CSV files into typed records.

Each file is parsed against its own header within the task that reads it, so a single plan handles any number of
header variants without a shuffle and without leaving the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, posexplode_outer, size, struct, when

from seatmeter.functions.csv_fields import (
    fields_sql,
    header_sql,
    lines_sql,
    typed_field_sql,
)
from seatmeter.functions.dates import report_day
from seatmeter.functions.evaluation import once
from seatmeter.functions.ids import is_blank_id
from seatmeter.functions.paths import folder_day, folder_name
from seatmeter.functions.quoting import literal
from seatmeter.schema import DELIVERY_COLUMNS, LOAD_ID, STRING_TYPE, ReportFamily
from seatmeter.storage.scratch import materialize

# Lineage columns, used only to track the source of a record.
FILE_COLUMNS = {"log_root": STRING_TYPE, "file_path": STRING_TYPE, "path_day": "date"}
METADATA_COLUMNS = {**FILE_COLUMNS, LOAD_ID: STRING_TYPE}


@dataclass(frozen=True)
class ContentSummary:
    """Summary of a set of files: header columns not in the family's schema, and the data line count."""

    extra_columns: tuple[str, ...]
    lines: int


@dataclass(frozen=True)
class Deliveries:
    """A set of delivered CSV files from one report family.

    Attributes:
        family: Report family the files belong to.
        chunks: One row per chunk of consecutive lines, with the columns ``file_path``, ``delivered_at``, ``header``,
            ``first_line`` (the header is line 1), ``lines`` and ``data_lines`` (the data line count).
            A typical file fits in one chunk.
    """

    family: ReportFamily
    chunks: DataFrame

    @classmethod
    def of_texts(cls, family: ReportFamily, files_df: DataFrame) -> Self:
        """Create deliveries from a DataFrame with one ``file_path``, ``delivered_at`` and ``csv_text`` per file."""
        parts_df = files_df.selectExpr(
            "*",
            "1L AS first_line",
            r"substring_index(csv_text, '\n', 1) AS header_line",
        )
        return cls.of_parts(family, parts_df)

    @classmethod
    def of_parts(cls, family: ReportFamily, parts_df: DataFrame) -> Self:
        """Like :meth:`of_texts`, but for line-aligned file splits that also have ``first_line`` and ``header_line``."""
        header = header_sql(f"{lines_sql('header_line')}[0]")
        chunks_df = parts_df.selectExpr(
            "file_path",
            "delivered_at",
            "first_line",
            f"{header} AS header",
            f"{lines_sql('csv_text')} AS lines",
        )
        return cls(family, _with_line_counts(chunks_df))

    def in_short_chunks(self, lines_per_chunk: int = 10_000) -> Self:
        """Split the files into small chunks so that a large file can be processed in parallel once staged."""
        chunks_sql = f"""inline(transform(sequence(0, size(lines) - 1, {lines_per_chunk:d}), skipped ->
            struct(first_line + skipped AS first_line, slice(lines, skipped + 1, {lines_per_chunk:d}) AS lines)))"""
        chunks_df = self.chunks.selectExpr(
            "file_path", "delivered_at", "header", chunks_sql
        )
        return replace(self, chunks=_with_line_counts(chunks_df))

    def staged(self) -> Self:
        """Materialize the chunks in shared storage, so :meth:`contents` does not need to reread the file text."""
        return replace(self, chunks=materialize(self.chunks, "deliveries"))

    def without(self, file_paths_df: DataFrame) -> Self:
        """Exclude the files whose ``file_path`` appears in ``file_paths_df``."""
        return replace(
            self, chunks=self.chunks.join(file_paths_df, "file_path", "anti")
        )

    def files(self) -> DataFrame:
        """Return each file's ``file_path``, ``path_day`` and ``header``."""
        return self.chunks.filter("first_line = 1").select(
            "file_path", folder_day().alias("path_day"), "header"
        )

    def contents(self) -> ContentSummary:
        """Find undeclared header columns and count data lines, collecting only one row per distinct column name."""
        column_stats = (
            self.chunks.select(
                "data_lines", posexplode_outer("header").alias("position", "name")
            )
            .groupBy("name")
            .agg(expr("sum(if(position > 0, 0, data_lines)) AS lines"))
            .collect()
        )
        extra_columns = {row.name for row in column_stats if row.name} - {
            *self.family.columns,
            *DELIVERY_COLUMNS,
        }
        return ContentSummary(
            tuple(sorted(extra_columns)), sum(row.lines for row in column_stats)
        )

    def record_fields(self) -> DataFrame:
        """Return one row per record with its ``file_path``, and its ``header`` and ``fields`` as string arrays."""
        return (
            self._split_lines()
            .filter("size(fields) = width")
            .select("file_path", "header", "fields")
        )

    def records(self, extra_columns: Mapping[str, str] | None = None) -> DataFrame:
        """Parse lines into typed rows, dropping those with unclosed quotes or a different field count than the header.

        The result has the family's columns, any ``extra_columns`` with the given SQL types, and the file metadata.
        """
        parser = _TypedColumnParser({**self.family.columns, **(extra_columns or {})})
        lines_df = self._split_lines(*parser.positions()).filter("size(fields) = width")
        return lines_df.selectExpr("*", *parser.values()).select(
            *parser.named(), *DELIVERY_COLUMNS, *FILE_COLUMNS
        )

    def checked_lines(
        self, extra_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Validate each data line, returning its ``line_number``, first ``line_fault`` and, if invalid, ``line_text``.

        The columns of :meth:`records` are nested in the ``record`` struct to avoid collisions with header names.
        """
        parser = _TypedColumnParser({**self.family.columns, **(extra_columns or {})})
        checks_sql = f"""struct(fields IS NULL AS is_open, size(fields) != width AS is_ragged,
                           {parser.has_unreadable_number()} AS has_bad_number)"""
        typed_df = (
            self._split_lines(*parser.positions())
            .selectExpr("*", *parser.values())
            .select(
                struct(*parser.named(), *DELIVERY_COLUMNS, *FILE_COLUMNS).alias(
                    "record"
                ),
                *parser.named(only=("date", "userid")),
                "line_number",
                expr(checks_sql).alias("line_fault"),
                "line_text",
            )
        )
        error = (
            when(F.col("line_fault.is_open"), "open_quote")
            .when(F.col("line_fault.is_ragged"), "field_count")
            .when(report_day(self.family).isNull(), "bad_date")
            .when(is_blank_id(), "blank_userid")
            .when(F.col("line_fault.has_bad_number"), "bad_number")
        )
        invalid_text = when(isnotnull("line_fault"), F.col("line_text"))
        return (
            typed_df.withColumn("line_fault", error)
            .withColumn("line_text", invalid_text)
            .drop("date", "userid")
        )

    def _split_lines(self, *per_file_sql: str) -> DataFrame:
        """Explode chunks into non-empty data lines and parse their fields. File-level values are computed only once."""
        files_df = self.chunks.select(
            "*",
            *(
                folder_name(level).alias(level)
                for level in ("account_id", "cloud_region", "log_root")
            ),
            folder_day().alias("path_day"),
            size("header").alias("width"),
            *map(expr, per_file_sql),
        )
        return (
            files_df.selectExpr("*", "posexplode(lines) AS (index, line_text)")
            .withColumn("line_number", expr("first_line + index"))
            .filter("line_number > 1 AND line_text != ''")
            .withColumn("fields", once(expr(fields_sql("line_text"))))
        )


class _TypedColumnParser:
    """Builder for SQL expressions that parse a line's fields into named, typed columns.

    All columns of the same type are parsed in one loop. One expression per column would make the generated code
    too large for the JVM to compile.
    """

    def __init__(self, types: Mapping[str, str]) -> None:
        self._types = types
        self._names = {
            dtype: [col for col in types if types[col] == dtype]
            for dtype in dict.fromkeys(types.values())
        }

    def positions(self) -> list[str]:
        """Build one expression per type for its columns' zero-based ``header`` positions (-1 if missing)."""
        return [
            f"""transform(array({", ".join(map(literal, names))}), name -> int(array_position(header, name)) - 1)
                AS `{sql_type} positions`"""
            for sql_type, names in self._names.items()
        ]

    def values(self) -> list[str]:
        """Build one expression per type that parses the ``fields`` at its :meth:`positions`."""
        return [
            f"""transform(`{sql_type} positions`, at -> {typed_field_sql("get(fields, at)", sql_type)})
                AS `{sql_type} values`"""
            for sql_type in self._names
        ]

    def named(self, only: Sequence[str] = ()) -> list[Column]:
        """Return the parsed :meth:`values` as named columns, restricted to ``only`` if given."""
        indexes = {
            name: index
            for names in self._names.values()
            for index, name in enumerate(names)
        }
        return [
            expr(f"get(`{self._types[name]} values`, {indexes[name]})").alias(
                _resolve_column_name(name)
            )
            for name in only or self._types
        ]

    def has_unreadable_number(self) -> str:
        """Build a predicate that is true if any non-empty numeric field failed to parse in :meth:`values`."""
        return " OR ".join(
            f"size(filter(`{sql_type} positions`, at -> get(fields, at) != ''))"
            f" > size(array_compact(`{sql_type} values`))"
            for sql_type in self._names
            if sql_type != STRING_TYPE
        )


def _with_line_counts(chunks_df: DataFrame) -> DataFrame:
    line_count_sql = (
        "size(filter(lines, (line, index) -> line != '' AND first_line + index > 1))"
    )
    return chunks_df.withColumn("data_lines", expr(line_count_sql))


def _resolve_column_name(header_name: str) -> str:
    """Return the header name, prefixed with ``csv_`` if it collides with a lineage metadata column."""
    return f"csv_{header_name}" if header_name in METADATA_COLUMNS else header_name
