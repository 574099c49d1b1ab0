"""Purchase jobs: raw CSV delivery -> typed table -> staged export.

* ``user_purchase_load``: creates the typed table if missing, cleans the raw file and appends
  its rows by position, all or nothing. Repeated rows are kept and the table has no
  key, so loading the same file twice stores it twice. A load run again under the same
  ``load_id`` (a retry after a stop) stores nothing twice.
* ``purchase_backlog_load``: many such loads in one job; a bad one does not stop the others.
* ``purchase_late_delivery_merge``: a delivery that repeats earlier lines. These are skipped, lines that
  do not fit are set aside, and the rest is appended.
* ``user_purchase_export``: stages customer_id, quantity and unit_price of the whole table, as
  uncompressed CSV with a header.
* ``purchase_load_and_export``: the chain; the export runs only after the load succeeded.
* ``user_purchase_jdbc_load`` / ``user_purchase_jdbc_export``: the same load and export with the
  table in a relational database reached over JDBC. The load checks every row before it writes
  anything, and publishes the rows in one database transaction.

There is no temporary file on a single machine and no row-by-row client: the raw file is read
in parallel, typed by expressions and appended by the cluster.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.operators.purchases import (
    drop_null_key,
    fitting_or_set_aside,
    load_ready_rows,
    load_violations,
    typed_rows,
    without_redelivered,
)
from stagewright.sources import jdbc
from stagewright.schemas import EXPORT_COLUMNS, INVOICE_DATE_FORMATS, PURCHASE_COLUMN_NAMES
from stagewright.sources.csv import export_csv, read_raw_purchases
from stagewright.sources.loads import LoadResult, is_stored, store_load, store_loads
from stagewright.sources.staging import ERROR_IF_EXISTS, OVERWRITE, refuse_existing
from stagewright.sources.tables import create_purchase_table, scan_table


def user_purchase_load(
    spark: SparkSession,
    csv_path: str,
    table: str,
    load_id: str | None = None,
    location: str | None = None,
    formats: Sequence[str] = INVOICE_DATE_FORMATS,
    multi_line: bool = True,
    in_parts: bool = False,
) -> LoadResult:
    """Append the rows of the raw purchase CSV at ``csv_path`` to ``table``; all or nothing.

    Rows without a customer are dropped before typing; a value that does not fit its column
    fails the load and leaves the table as it was. ``in_parts`` suits few large files.
    """
    create_purchase_table(spark, table, location)
    if load_id is not None and is_stored(spark, table, load_id):
        return LoadResult(load_id, 0, True)
    rows = load_ready_rows(read_raw_purchases(spark, csv_path, multi_line, in_parts), formats)
    return store_load(rows, table, load_id, csv_path)


def purchase_backlog_load(
    spark: SparkSession,
    deliveries: DataFrame,
    table: str,
    location: str | None = None,
    formats: Sequence[str] = INVOICE_DATE_FORMATS,
) -> list[LoadResult]:
    """Append a backlog of deliveries to ``table``, each load id all or nothing, in one pass over the lines.

    ``deliveries`` has load_id, source (the delivered file) and the eight raw columns. Rules for rows and values are those
    of ``user_purchase_load``; a value that does not fit fails its own load only. Loads stored before are skipped. What is
    stored can be read with ``sources.loads.read_ledger``.
    """
    create_purchase_table(spark, table, location)
    named = deliveries.withColumn("load_id", F.col("load_id").cast("string"))
    rows = typed_rows(drop_null_key(named), formats).select("load_id", "source", "misfit", *PURCHASE_COLUMN_NAMES)
    return store_loads(rows, named.select("load_id", "source"), table)


def purchase_late_delivery_merge(
    spark: SparkSession,
    csv_path: str,
    earlier_csv_path: str,
    table: str,
    load_id: str | None = None,
    location: str | None = None,
    formats: Sequence[str] = INVOICE_DATE_FORMATS,
) -> LoadResult:
    """Append the lines of a later raw delivery that the earlier one does not hold; all or nothing.

    Lines equal to an earlier one (missing-value tokens and null are one value) are skipped, all copies of them. Of the rest,
    lines without a customer are dropped, and lines with a value that does not fit are set aside, raw and unchanged:
    ``sources.loads.read_set_aside`` returns them. They appear together with the appended rows.
    """
    create_purchase_table(spark, table, location)
    late, earlier = (read_raw_purchases(spark, path) for path in (csv_path, earlier_csv_path))
    return store_load(fitting_or_set_aside(without_redelivered(late, earlier), formats), table, load_id, csv_path)


def user_purchase_export(
    spark: SparkSession, table: str, output_path: str, mode: str = ERROR_IF_EXISTS
) -> None:
    """Stage customer_id, quantity, unit_price of every table row as CSV with a header."""
    export_csv(scan_table(spark, table).select(*EXPORT_COLUMNS), output_path, mode)


def purchase_load_and_export(
    spark: SparkSession,
    csv_path: str,
    table: str,
    output_path: str,
    load_id: str | None = None,
    location: str | None = None,
    mode: str = ERROR_IF_EXISTS,
) -> LoadResult:
    """Load the raw file, then (only if the load succeeded) export the whole table.

    An export path that ``mode`` does not allow to replace is refused before anything is loaded.
    """
    refuse_existing(spark, output_path, mode)
    result = user_purchase_load(spark, csv_path, table, load_id, location)
    user_purchase_export(spark, table, output_path, mode)
    return result


def user_purchase_jdbc_load(
    spark: SparkSession,
    csv_path: str,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    multi_line: bool = True,
    load_id: str | None = None,
) -> None:
    """Load the raw purchase CSV into a database table: validate every row, then append all
    rows in one transaction. A ``load_id`` that is stored already appends nothing."""
    jdbc.create_purchase_table(spark, url, table, properties)
    if load_id is not None and jdbc.is_stored(spark, url, table, load_id, properties):
        return
    raw = read_raw_purchases(spark, csv_path, multi_line)
    misfit = load_violations(raw).select("failed_column").limit(1).collect()
    if misfit:
        raise ValueError(f"purchase value does not fit table column {misfit[0][0]}; nothing stored")
    jdbc.append_all_or_nothing(load_ready_rows(raw), url, table, properties, load_id=load_id)


def user_purchase_jdbc_export(
    spark: SparkSession,
    url: str,
    table: str,
    output_path: str,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    mode: str = ERROR_IF_EXISTS,
) -> None:
    """Read the whole database table in parallel customer_id ranges; stage three columns as CSV."""
    rows = jdbc.read_ranges(spark, url, table, "customer_id", num_partitions, properties)
    export_csv(rows.select(*EXPORT_COLUMNS), output_path, mode)


def purchase_jdbc_load_and_export(
    spark: SparkSession,
    csv_path: str,
    url: str,
    table: str,
    output_path: str,
    properties: dict[str, str] | None = None,
    mode: str = ERROR_IF_EXISTS,
    load_id: str | None = None,
) -> None:
    """The same chain with the purchase table in a relational database."""
    refuse_existing(spark, output_path, mode)
    user_purchase_jdbc_load(spark, csv_path, url, table, properties, load_id=load_id)
    user_purchase_jdbc_export(spark, url, table, output_path, properties=properties, mode=mode)


def _main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load raw purchases and stage the export.")
    parser.add_argument("--csv_file", required=True)
    parser.add_argument("--table", default="user_purchase")
    parser.add_argument("--output_path", required=True)
    parser.add_argument("--load_id")
    parser.add_argument("--mode", default=ERROR_IF_EXISTS, choices=(ERROR_IF_EXISTS, OVERWRITE))
    parser.add_argument("--jdbc_url", help="keep the table in this database instead of the catalog")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("stagewright-purchases").getOrCreate()
    if args.jdbc_url:
        purchase_jdbc_load_and_export(spark, args.csv_file, args.jdbc_url, args.table, args.output_path, mode=args.mode, load_id=args.load_id)
    else:
        purchase_load_and_export(spark, args.csv_file, args.table, args.output_path, args.load_id, mode=args.mode)


if __name__ == "__main__":
    _main()
