"""Loads into a file-based table, each stored whole or not at all.

A load is one folder inside the table's folder, named after its load id. It is written under a hidden name, which readers
pass over, and appears by a single rename that fails if the name is taken. So a stop at any moment leaves either
nothing or everything, and a load run again under the same id stores nothing twice. The folder also holds the load's
entry in the ledger and the lines it set aside, which therefore appear together with its rows. What a load that died
midway leaves behind stays hidden and disturbs no later load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stagewright.functions.cleaning import fit_text
from stagewright.sources import staging
from stagewright.sources.tables import describe_columns, table_properties

LEDGER_SCHEMA = "load_id string, source string, rows bigint, loaded_at timestamp_ntz"
#: Column of a load's rows that holds, as a struct, a line kept out of the table; null for lines to store.
SET_ASIDE = "set_aside"

REMOVALS_SCHEMA = "load_id string, repeats string"

_ENTRY = "_entry"
_ASIDE = "_aside"
_REMOVALS = "_removals"
_REMOVED = "_removed"


class TableLayoutError(RuntimeError):
    """The table does not read folders inside its folder, so loads stored there would be invisible."""


@dataclass(frozen=True)
class LoadResult:
    load_id: str | None
    rows: int
    skipped: bool
    #: First table column that a value of the load does not fit; such a load stores nothing.
    misfit: str | None = None


@dataclass(frozen=True)
class _Storage:
    location: str
    format: str

    def folder(self, load_id: str) -> str:
        return f"{self.location}/{_folder_name(load_id)}"


def _folder_name(load_id: str) -> str:
    return f"load-{hashlib.sha256(load_id.encode()).hexdigest()[:32]}"


def _folder_names(load_id: Column) -> Column:
    return F.concat(F.lit("load-"), F.substring(F.sha2(load_id, 256), 1, 32))


def _storage(spark: SparkSession, table: str) -> _Storage:
    found = table_properties(spark, table)
    if "recursiveFileLookup=true" not in found.get("Storage Properties", ""):
        raise TableLayoutError(
            f"{table} does not read inner folders; create it with OPTIONS (recursiveFileLookup 'true')"
        )
    return _Storage(found["Location"].rstrip("/"), found["Provider"])


def is_stored(spark: SparkSession, table: str, load_id: str) -> bool:
    return staging.path_exists(spark, _storage(spark, table).folder(load_id))


def _publish(spark: SparkSession, written: str, folder: str, entries: Iterable[dict]) -> bool:
    """Add the ledger entries to the folder ``written`` and rename it; False if the load was stored already."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")
    lines = [json.dumps(entry | {"loaded_at": now}) for entry in entries]
    staging.write_text(spark, f"{written}/{_ENTRY}/sources.json", "\n".join(lines))
    try:
        staging.rename_new(spark, written, folder)
    except staging.OutputExistsError:
        return False
    return True


def _fitted(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the table's columns by position; a value that does not fit its column fails the write."""
    columns = describe_columns(rows.sparkSession, table).collect()
    given = [c for c in rows.columns if c != SET_ASIDE]
    if len(given) != len(columns):
        raise ValueError(f"{table} has {len(columns)} columns, the rows have {len(given)}")
    types, typed, misfits = dict(rows.dtypes), [], []
    for old, (name, kind) in zip(given, columns, strict=True):
        value, limit = F.col(f"`{old}`"), re.fullmatch(r"varchar\((\d+)\)", kind)
        if types[old] == kind:
            typed.append(value.alias(name))
            continue
        fit = fit_text(value.cast("string"), int(limit[1])) if limit else value.try_cast(kind)
        typed.append(fit.alias(name))
        misfits.append((name, (value.isNotNull() & fit.isNull()).alias(f"_misfit_{name}")))
    kept = [SET_ASIDE] if SET_ASIDE in rows.columns else []
    checked = rows.select(*typed, *[flag for _, flag in misfits], *kept)
    failure = F.coalesce(*[F.when(F.col(f"_misfit_{name}"), name) for name, _ in misfits], F.lit(None).cast("string"))
    guard = F.raise_error(F.concat(F.lit("value does not fit table column "), failure))
    return checked.select(*[F.when(failure.isNull(), F.col(name)).otherwise(guard).alias(name) for name, _ in columns], *kept)


def store_load(rows: DataFrame, table: str, load_id: str | None = None, source: str | None = None) -> LoadResult:
    """Store ``rows`` in ``table``, the i-th column in the i-th table column, unless ``load_id`` is stored already.

    Rows with a value in the column ``set_aside`` stay out of the table; ``read_set_aside`` returns them. Without a load id
    the rows are always stored. The result counts the rows stored.
    """
    spark = rows.sparkSession
    storage = _storage(spark, table)
    folder = storage.folder(load_id or uuid.uuid4().hex)
    if staging.path_exists(spark, folder):
        return LoadResult(load_id, 0, True)
    written = staging.staging_path(folder)
    seen, fitted = Observation(), _fitted(rows, table)
    aside = SET_ASIDE in rows.columns
    stored = F.col(SET_ASIDE).isNull() if aside else F.lit(True)
    counted = fitted.observe(seen, F.count_if(stored).alias("rows"))
    try:
        if aside:
            counted.withColumn("stored", stored).write.partitionBy("stored").format(storage.format).save(written)
            if staging.path_exists(spark, f"{written}/stored=false"):
                staging.rename(spark, f"{written}/stored=false", f"{written}/{_ASIDE}")
        else:
            counted.write.format(storage.format).save(written)
        n = int(seen.get.get("rows", 0))
        new = _publish(spark, written, folder, [{"load_id": load_id, "source": source, "rows": n}])
    finally:
        staging.delete_own(spark, written)
    spark.catalog.refreshTable(table)
    return LoadResult(load_id, n if new else 0, not new)


def store_loads(rows: DataFrame, sources: DataFrame, table: str) -> list[LoadResult]:
    """Store many loads with one write; each appears whole or not at all, and none holds up another.

    ``rows`` has load_id, source and misfit (null where every value fits), then the table's columns. One misfit fails its
    whole load. ``sources`` has a (load_id, source) row for everything delivered, also where no row is left to store.
    Loads stored earlier are skipped. The driver keeps one entry for each load and source.
    """
    spark = rows.sparkSession
    storage = _storage(spark, table)
    delivered = defaultdict(list)
    for load_id, source in sources.distinct().collect():
        delivered[load_id].append(source)
    present = set(staging.list_names(spark, storage.location))
    waiting = [load_id for load_id in delivered if _folder_name(load_id) not in present]
    results = [LoadResult(load_id, 0, True) for load_id in delivered if _folder_name(load_id) in present]
    if not waiting:
        return results
    if results:
        rows = rows.join(spark.createDataFrame([(i,) for i in waiting], "load_id string"), "load_id", "left_semi")
    written = staging.staging_path(f"{storage.location}/loads")
    try:
        dealt = rows.withColumn("folder", _folder_names(F.col("load_id"))).hint("rebalance", "folder")
        dealt.write.partitionBy("folder").format(storage.format).save(written)
        found = spark.read.format(storage.format).schema("load_id string, source string, misfit string").load(written)
        stored = {r[:2]: r[2:] for r in found.groupBy("load_id", "source").agg(F.count("*"), F.min("misfit")).collect()}
        for load_id in waiting:
            counts = {source: stored.get((load_id, source), (0, None)) for source in delivered[load_id]}
            misfit = min((m for _, m in counts.values() if m), default=None)
            if misfit:
                results.append(LoadResult(load_id, 0, False, misfit))
                continue
            entries = [{"load_id": load_id, "source": source, "rows": n} for source, (n, _) in counts.items()]
            new = _publish(spark, f"{written}/folder={_folder_name(load_id)}", storage.folder(load_id), entries)
            results.append(LoadResult(load_id, sum(e["rows"] for e in entries) if new else 0, not new))
    finally:
        staging.delete_own(spark, written)
    spark.catalog.refreshTable(table)
    return results


def _read_inner(spark: SparkSession, storage: _Storage, inner: str, kind: str, schema: str, folder: str = "load-*") -> DataFrame:
    pattern = f"{storage.location}/{folder}/{inner}"
    if not staging.any_path(spark, pattern):
        return spark.createDataFrame([], schema)
    return spark.read.format(kind).schema(schema).load(pattern)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row for each stored load and source: load_id, source, rows, loaded_at. The rows add up to the table's."""
    return _read_inner(spark, _storage(spark, table), _ENTRY, "json", LEDGER_SCHEMA)


def read_set_aside(spark: SparkSession, table: str, columns: str, load_id: str | None = None) -> DataFrame:
    """The lines, with the given columns, that a load (or all of them) kept out of the table."""
    storage = _storage(spark, table)
    folder = "load-*" if load_id is None else _folder_name(load_id)
    return _read_inner(spark, storage, _ASIDE, storage.format, f"{SET_ASIDE} struct<{columns}>", folder).select(f"{SET_ASIDE}.*")


def repeated_loads(spark: SparkSession, table: str) -> DataFrame:
    """(load_id, repeats) for each load that stored the same rows, each equally often, as an earlier one.

    Loads are told apart by their number of rows and two independent sums of row hashes. Of equal loads the one with the
    lowest id is the original; ids that are whole numbers sort as numbers. Loads without rows repeat nothing.
    """
    names = [name for name, _ in describe_columns(spark, table).collect()]
    values = [v for name in names for v in (F.col(name).isNull(), F.col(name))]  # a null alone leaves a hash unchanged
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    folder = F.regexp_extract("_metadata.file_path", r"/(load-[0-9a-f]{32})/", 1)
    contents = spark.table(table).groupBy(folder.alias("folder")).agg(F.count("*").alias("n"), *sums)
    ids = read_ledger(spark, table).select("load_id", _folder_names(F.col("load_id")).alias("folder")).distinct()
    same = Window.partitionBy("n", "sum_1", "sum_2").orderBy(F.col("load_id").try_cast("bigint").asc_nulls_last(), "load_id")
    first = contents.join(ids, "folder").select("load_id", F.first("load_id").over(same).alias("repeats"))
    return first.where("load_id != repeats")


def _move_loads(spark: SparkSession, storage: _Storage, removal: str) -> None:
    """Carry out a noted removal, also one that was stopped midway, and mark it as done."""
    noted = spark.read.schema(REMOVALS_SCHEMA).json(f"{storage.location}/{_REMOVALS}/{removal}/open").collect()
    staging.make_dirs(spark, f"{storage.location}/{_REMOVED}/{removal}")
    for load_id, _ in noted:
        if staging.path_exists(spark, storage.folder(load_id)):
            staging.rename_new(spark, storage.folder(load_id), f"{storage.location}/{_REMOVED}/{removal}/{_folder_name(load_id)}")
    staging.rename_new(spark, f"{storage.location}/{_REMOVALS}/{removal}/open", f"{storage.location}/{_REMOVALS}/{removal}/done")


def take_out_repeated_loads(spark: SparkSession, table: str) -> int:
    """Take every load that repeats an earlier one out of ``table``; returns how many.

    The list of these loads is written first and appears by one rename. From then on the removal is decided: if it stops
    midway, the next call finishes it before it looks for more. Until then nothing is taken out. The loads' folders
    are kept under hidden names, and ``read_removals`` lists them. A load taken out can be stored again under its id.
    """
    storage = _storage(spark, table)
    removals = f"{storage.location}/{_REMOVALS}"
    for removal in staging.list_names(spark, removals):
        if staging.path_exists(spark, f"{removals}/{removal}/open"):
            _move_loads(spark, storage, removal)
    spark.catalog.refreshTable(table)
    found = repeated_loads(spark, table).collect()
    if found:
        removal = uuid.uuid4().hex
        written = staging.staging_path(f"{storage.location}/removal")
        try:
            staging.write_text(spark, f"{written}/open/loads.json", "\n".join(json.dumps(r.asDict()) for r in found))
            staging.make_dirs(spark, removals)
            staging.rename_new(spark, written, f"{removals}/{removal}")
        finally:
            staging.delete_own(spark, written)
        _move_loads(spark, storage, removal)
        spark.catalog.refreshTable(table)
    return len(found)


def read_removals(spark: SparkSession, table: str) -> DataFrame:
    """(load_id, repeats) for every load taken out of ``table``, with the load that it repeated."""
    return _read_inner(spark, _storage(spark, table), "*/*", "json", REMOVALS_SCHEMA, _REMOVALS)
