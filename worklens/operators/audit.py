"""Build a single audit table that previews the columns and first rows of several results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.operators.ranking import top_k
from worklens.operators.reshaping import union_with_label


@dataclass(frozen=True)
class AuditedTable:
    """A result to audit, sorted by ``first_by`` then ``key``. ``rows`` is None if not produced."""

    rows: DataFrame | None
    key: Sequence[str]
    first_by: Sequence[Column] = ()


def build_audit_rows(tables: Mapping[str, AuditedTable], k: int = 50) -> DataFrame:
    """Return the column names and the first ``k`` rows, as JSON, of each ``dataset``.

    A missing or empty dataset produces a single placeholder row at position 0.
    """
    available_dfs = [table.rows for table in tables.values() if table.rows is not None]
    if not available_dfs:
        raise ValueError("There is no result to audit")
    empty_table = AuditedTable(available_dfs[0].sparkSession.range(0), ["id"])
    previews = {
        name: _preview_rows(empty_table if table.rows is None else table, k)
        for name, table in tables.items()
    }
    return union_with_label("dataset", previews)


def _preview_rows(table: AuditedTable, k: int) -> DataFrame:
    columns = table.rows.columns
    row_key = F.concat_ws("|", *table.key)
    preview_cols = {
        "row_key": row_key,
        "column_names": F.lit(",".join(columns)),
        "row_json": F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}),
    }
    is_data_row = F.col("position") > 0
    return top_k(table.rows, [*table.first_by, row_key], k, keep_empty=True).select(
        "position",
        *(
            F.when(is_data_row, value).alias(name)
            for name, value in preview_cols.items()
        )
    )
