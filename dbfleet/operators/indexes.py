"""Index, statistics and buffer-pool advice from collected catalog views.

Inputs are database-scoped snapshots keyed by KD = (server_id, captured_at,
database_id): ``indexes``, ``index_usage``, ``index_physical``,
``index_operations``, ``statistics``, ``objects``, ``partitions``,
``allocation_units``, ``buffer_pages`` and the missing-index views.  Every
join and ranking includes KD, because object and index ids repeat across
databases and servers.  The results are advice; nothing is rebuilt here (see
``maintenance`` for the table-level rewrites).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, half_up, top_n
from dbfleet.functions.rules import RESOURCE_DATABASE_ID

KD = (*K, "database_id")

# Name patterns of system tables left out of table sizes (LIKE patterns, where
# ``_`` matches any one character).
SYSTEM_TABLE_PATTERNS = (
    "sys%", "queue_%", "filestream_tombstone%", "fulltext%", "ifts_comp_fragment%",
    "filetable_updates%", "xml_index_nodes%",
)


def _user_indexes(indexes: DataFrame, objects: DataFrame) -> DataFrame:
    o = objects.filter(F.col("type") == "U").select(
        *KD, "object_id", F.col("name").alias("table_name"), "schema_name")
    i = indexes.select(*KD, "object_id", "index_id", F.col("name").alias("index_name"),
                       F.col("type_desc").alias("index_type"), "fill_factor")
    return i.join(o, [*KD, "object_id"], "inner")


def missing_index_ranking(stats: DataFrame, groups: DataFrame, details: DataFrame,
                          partitions: DataFrame | None = None) -> DataFrame:
    """Missing-index suggestions with their advantage:
    seeks × average cost × impact × 0.01, at 2 places, largest first per KD.

    With ``partitions`` the table's row count is added (heap or clustered
    index rows) and duplicate suggestions removed.
    """
    s = stats.select(*K, F.col("group_handle").alias("index_group_handle"), "user_seeks", "unique_compiles",
                     "avg_total_user_cost", "avg_user_impact", "last_user_seek")
    j = (s.join(groups.select(*K, "index_group_handle", "index_handle"), [*K, "index_group_handle"], "inner")
         .join(details.select(*K, "index_handle", "database_id", "object_id", "statement", "equality_columns",
                              "inequality_columns", "included_columns"), [*K, "index_handle"], "inner"))
    adv = F.col("user_seeks") * F.col("avg_total_user_cost") * F.col("avg_user_impact") * F.lit(0.01)
    j = j.withColumn("index_advantage", F.round(adv.cast("decimal(38,6)"), 2).cast("decimal(18,2)"))
    cols = [*KD, "object_id", "statement", "equality_columns", "inequality_columns", "included_columns",
            "user_seeks", "unique_compiles", "avg_total_user_cost", "avg_user_impact", "last_user_seek",
            "index_advantage"]
    if partitions is not None:
        rows = (partitions.filter(F.col("index_id") < 2)
                .groupBy(*KD, "object_id").agg(F.sum("rows").alias("table_rows")))
        j = j.join(rows, [*KD, "object_id"], "left")
        cols.append("table_rows")
        out = j.select(*cols).distinct()
    else:
        out = j.select(*cols)
    return top_n(out, KD, [F.col("index_advantage").desc(), F.col("statement").asc(),
                           F.col("equality_columns").asc_nulls_first()], None)


def write_heavy_indexes(index_usage: DataFrame, indexes: DataFrame, objects: DataFrame) -> DataFrame:
    """Non-clustered user-table indexes written more than read: by the
    difference, then writes down, then reads up."""
    u = index_usage.withColumn("reads", F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")) \
        .withColumn("writes", F.col("user_updates"))
    j = u.join(_user_indexes(indexes, objects), [*KD, "object_id", "index_id"], "inner").filter(
        (F.col("index_id") > 1) & (F.col("writes") > F.col("reads")))
    j = j.withColumn("difference", F.col("writes") - F.col("reads"))
    r = top_n(j, KD, [F.col("difference").desc(), F.col("writes").desc(), F.col("reads").asc(),
                      F.col("object_id").asc(), F.col("index_id").asc()], None)
    return r.select(*KD, "rank", "table_name", "index_name", "index_id", "index_type", "fill_factor",
                    "writes", "reads", "difference")


def index_activity(index_usage: DataFrame, indexes: DataFrame, objects: DataFrame, by: str = "reads") -> DataFrame:
    """Reads, writes and last-use times per user-table index, ranked by reads
    (``by="reads"``) or writes."""
    u = index_usage.withColumn("reads", F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")) \
        .withColumn("writes", F.col("user_updates"))
    j = u.join(_user_indexes(indexes, objects), [*KD, "object_id", "index_id"], "inner")
    key = "reads" if by == "reads" else "writes"
    r = top_n(j, KD, [F.col(key).desc(), F.col("object_id").asc(), F.col("index_id").asc()], None)
    return r.select(*KD, "rank", "table_name", "index_name", "index_id", "reads", "writes",
                    "last_user_seek", "last_user_scan", "last_user_lookup", "last_user_update")


def statistics_age(objects: DataFrame, indexes: DataFrame, statistics: DataFrame,
                   partitions: DataFrame) -> DataFrame:
    """Last statistics update of every non-empty index partition of tables and
    views, newest first.  An index's statistics share its id."""
    o = objects.filter(F.col("type").isin("U", "V")).select(
        *KD, "object_id", F.concat_ws(".", "schema_name", "name").alias("object_name"))
    i = indexes.select(*KD, "object_id", "index_id", F.col("name").alias("index_name"))
    flags = [c for c in ("auto_created", "user_created", "no_recompute") if c in statistics.columns]
    st = statistics.select(*KD, "object_id", F.col("stats_id").alias("index_id"), *flags, "last_updated")
    p = partitions.filter(F.col("rows") > 0).select(*KD, "object_id", "index_id", "rows")
    j = o.join(i, [*KD, "object_id"]).join(st, [*KD, "object_id", "index_id"]).join(
        p, [*KD, "object_id", "index_id"])
    r = top_n(j, KD, [F.col("last_updated").desc_nulls_last(), F.col("object_id").asc(),
                      F.col("index_id").asc()], None)
    return r.select(*KD, "rank", "object_name", "index_name", "index_id", "rows", *flags, "last_updated")


def volatile_statistics(objects: DataFrame, statistics: DataFrame) -> DataFrame:
    """Statistics modified since their last update, outside system and
    internal tables, most modified first."""
    o = objects.filter(~F.col("type").isin("S", "IT")).select(*KD, "object_id", F.col("name").alias("table_name"))
    s = statistics.filter(F.col("modification_counter") > 0)
    j = s.join(o, [*KD, "object_id"], "inner")
    r = top_n(j, KD, [F.col("modification_counter").desc(), F.col("object_id").asc(),
                      F.col("stats_id").asc()], None)
    return r.select(*KD, "rank", "table_name", F.col("name").alias("statistics_name"), "modification_counter",
                    "rows", "rows_sampled", "last_updated")


FRAGMENTATION_PRESETS = {
    # (strict lower bound, minimum pages exclusive, skip vendor objects, order)
    "default": (False, 10, False, "smallest"),
    "all_databases": (True, None, True, "smallest"),
    "report": (False, 2500, False, "worst"),
}


def fragmentation_plan(index_physical: DataFrame, indexes: DataFrame, objects: DataFrame,
                       preset: str = "default") -> DataFrame:
    """Rebuild or reorganize advice per index: REBUILD at 30 percent or more,
    REORGANIZE from 5 percent.  Presets: ``default`` (≥ 5 %, more than 10
    pages, smallest first), ``all_databases`` (> 5 %, vendor objects skipped,
    no page floor), ``report`` (more than 2,500 pages, worst first)."""
    strict, min_pages, skip_vendor, order = FRAGMENTATION_PRESETS[preset]
    frag = F.col("avg_fragmentation_in_percent")
    o = objects.select(*KD, "object_id", F.col("name").alias("table_name"), "schema_name", "is_ms_shipped")
    i = indexes.select(*KD, "object_id", "index_id", F.col("name").alias("index_name"))
    j = index_physical.join(o, [*KD, "object_id"], "inner").join(i, [*KD, "object_id", "index_id"], "left")
    j = j.filter((frag > 5) if strict else (frag >= 5))
    if min_pages is not None:
        j = j.filter(F.col("page_count") > min_pages)
    if skip_vendor:
        j = j.filter(~F.col("is_ms_shipped"))
    j = j.withColumn("action", F.when(frag >= 30, F.lit("REBUILD")).otherwise(F.lit("REORGANIZE")))
    sort = [F.col("page_count").asc(), frag.desc()] if order == "smallest" else [frag.desc(), F.col("page_count").desc()]
    r = top_n(j, KD, [*sort, F.col("object_id").asc(), F.col("index_id").asc()], None)
    return r.select(*KD, "rank", "schema_name", "table_name", "index_name", "index_id", "index_type_desc",
                    "avg_fragmentation_in_percent", "fragment_count", "page_count", "action")


def lock_wait_hotspots(index_operations: DataFrame, objects: DataFrame, indexes: DataFrame) -> DataFrame:
    """Row and page lock waits per table, index and partition (user objects,
    id > 100), keeping those with any wait time, largest first."""
    ops = index_operations.filter(F.col("object_id") > 100)
    g = ops.groupBy(*KD, "object_id", "index_id", "partition_number").agg(
        F.sum("row_lock_wait_count").alias("row_lock_waits"), F.sum("row_lock_wait_in_ms").alias("row_lock_wait_ms"),
        F.sum("page_lock_wait_count").alias("page_lock_waits"),
        F.sum("page_lock_wait_in_ms").alias("page_lock_wait_ms"))
    g = g.withColumn("total_wait_ms", F.col("row_lock_wait_ms") + F.col("page_lock_wait_ms")).filter(
        F.col("total_wait_ms") > 0)
    o = objects.select(*KD, "object_id", F.col("name").alias("table_name"))
    i = indexes.select(*KD, "object_id", "index_id", F.col("name").alias("index_name"))
    j = g.join(o, [*KD, "object_id"], "left").join(i, [*KD, "object_id", "index_id"], "left")
    r = top_n(j, KD, [F.col("total_wait_ms").desc(), F.col("object_id").asc(), F.col("index_id").asc(),
                      F.col("partition_number").asc()], None)
    return r.select(*KD, "rank", "table_name", "index_name", "partition_number", "row_lock_waits",
                    "row_lock_wait_ms", "page_lock_waits", "page_lock_wait_ms", "total_wait_ms")


def table_sizes(partitions: DataFrame, objects: DataFrame) -> DataFrame:
    """Rows and compression per user table (heap or clustered index), without
    the system table name patterns."""
    o = objects.select(*KD, "object_id", "schema_name", F.col("name").alias("table_name"))
    for p in SYSTEM_TABLE_PATTERNS:
        o = o.filter(~F.col("table_name").ilike(p))
    p = partitions.filter(F.col("index_id") < 2)
    j = p.join(o, [*KD, "object_id"], "inner")
    return j.groupBy(*KD, "schema_name", "table_name", F.col("data_compression_desc").alias("compression")).agg(
        F.sum("rows").alias("row_count"))


def buffer_share_by_database(buffer_pages: DataFrame) -> DataFrame:
    """Cached MB per database (pages × 8 / 1024 at 2 places) with rank and
    percent of the capture, both from the rounded figure; the resource
    database is left out."""
    g = (buffer_pages.filter(F.col("database_id") != RESOURCE_DATABASE_ID)
         .groupBy(*KD).agg(F.count(F.lit(1)).alias("pages")))
    g = g.withColumn("cached_mb", half_up(F.col("pages") * 8, 1024, 2, 18))
    r = top_n(g, K, [F.col("cached_mb").desc(), F.col("database_id").asc()], None)
    total = F.sum("cached_mb").over(Window.partitionBy(*K))
    return r.select(*KD, "rank", "cached_mb",
                    half_up(F.col("cached_mb") * 100, total, 2, 5).alias("buffer_pct"))


def buffer_by_object(buffer_pages: DataFrame, allocation_units: DataFrame, partitions: DataFrame) -> DataFrame:
    """Cached pages and MB per object and index with compression and the rows of
    all its partitions of that compression, cached or not.

    Pages are counted per allocation unit first (a partial aggregate over the
    one-row-per-page table), then joined to allocation units and partitions.
    """
    per_unit = buffer_pages.groupBy(*KD, "allocation_unit_id").agg(F.count(F.lit(1)).alias("pages"))
    au = allocation_units.select(*KD, "allocation_unit_id", F.col("container_id").alias("hobt_id"))
    p = partitions.filter(F.col("object_id") > 100).select(
        *KD, "hobt_id", "object_id", "index_id", "rows", F.col("data_compression_desc").alias("compression"))
    j = per_unit.join(au, [*KD, "allocation_unit_id"]).join(p, [*KD, "hobt_id"])
    index = [*KD, "object_id", "index_id", "compression"]
    g = (j.groupBy(*index).agg(F.sum("pages").alias("cached_pages"))
         .join(p.groupBy(*index).agg(F.sum("rows").alias("rows")), index))
    r = top_n(g.withColumn("cached_mb", half_up(F.col("cached_pages") * 8, 1024, 2, 18)), KD,
              [F.col("cached_pages").desc(), F.col("object_id").asc(), F.col("index_id").asc()], None)
    return r.select(*KD, "rank", "object_id", "index_id", "compression", "rows", "cached_pages", "cached_mb")



def plans_missing_index(cached_plans: DataFrame, query_plans: DataFrame, n: int = 25) -> DataFrame:
    """The most used cached plans per database whose plan text reports a
    missing index."""
    qp = query_plans.filter(F.col("query_plan").contains("MissingIndex")).select(
        *K, "plan_handle", "database_id", "object_id", "query_plan")
    size = [c for c in ("size_in_bytes",) if c in cached_plans.columns]
    cp = cached_plans.select(*K, "plan_handle", "usecounts", *size, "objtype")
    j = qp.join(cp, [*K, "plan_handle"], "inner")
    r = top_n(j, KD, [F.col("usecounts").desc(), F.col("plan_handle").asc()], n)
    return r.select(*KD, "rank", "plan_handle", "object_id", "objtype", "usecounts", *size, "query_plan")
