"""Mix document sources to target weights by entropy balancing.

Every document gets a rate, the number of times it should be read. Among all rates that give each source its
target number of words, in the proportions its short and long documents have now, entropy balancing takes
those closest to 1 (in relative entropy). They have the form ``exp(tilt * size)``, cut off at the allowed number
of repeats, with one tilt for each source and size class. The tilts solve a convex problem by Newton's
method, each step an aggregation. Rates are then rounded to whole copies, the rounding errors of large
documents being made good by smaller ones of the same source. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which the documents of a source and size class are divided for rounding.
_BINS = 512


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``_source``, ``_size`` (words; 0 for null), ``_class`` (its binary order) and ``_chance`` (from the id)."""
    return docs.withColumn("_size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")) \
        .withColumn("_source", F.col(source_col)) \
        .withColumn("_class", F.when(F.col("_size") > 0, F.length(F.bin("_size")) - 1).otherwise(-1)) \
        .withColumn("_chance", F.shiftrightunsigned(F.xxhash64(id_col, F.lit("mixing")), 11) / F.lit(2.0 ** 53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """(_source, source_size, target): all words shared out by weight, no source getting over ``repeats`` times its own.

    Weights go to the sources in code-point order, null last, and start again when they are used up. What a
    full source cannot take is shared among the others by weight. One task handles the table of sources.
    """
    nth = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    full = F.col("source_size") * repeats
    table = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size")) \
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (nth % len(weights) + 1).cast("int")))
    rising = Window.orderBy(full / F.col("weight"), F.col("_source"))
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(full).over(before), F.lit(0))
    return table.withColumn("level", left / F.sum("weight").over(after)) \
        .select("_source", "source_size", F.least(full.cast("double"), F.col("weight") * F.max("level").over(everywhere)).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3,
                close: float = 1e-6, rounds: int = 60) -> DataFrame:
    """The tilt and rounding limit of each source and size class, from the columns that :func:`sized` adds."""
    counts = stored(sizes.groupBy("_source", "_class", "_size").agg(F.count("*").alias("n")), "sizes")
    targets = source_targets(counts.select("_source", (F.col("_size") * F.col("n")).alias("_size")), weights, repeats)
    words = F.sum(F.col("n") * F.col("_size"))
    cells = counts.groupBy("_source", "_class").agg(words.alias("words"), (words / F.sum("n")).alias("mean"))
    same = lambda a, b: a["_source"].eqNullSafe(b["_source"])
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    most = F.log(F.lit(float(repeats))) * 2 + 1  # sizes of a class are over half their mean, so all rates are cut off here
    full = share > repeats * (1 - 1e-9)
    state = stored(cells.join(targets, same(cells, targets)).select(
        cells["_source"], "_class", "mean", "source_size", "target", (share * F.col("words")).alias("want"),
        F.when(full, most).otherwise(F.log(F.greatest(share, F.lit(1e-12)))).alias("tilt"),
        F.lit(-60.0).alias("low"), most.alias("high"), (full | (F.col("_class") < 0)).alias("done")), "tilts")
    key = ["_source", "_class"]
    for _ in range(rounds):
        if state.where("not done").isEmpty():
            break
        s, c = state.alias("s"), counts.alias("c")
        x = F.col("c._size") / F.col("s.mean")
        free = F.exp(F.col("s.tilt") * x)
        amount = F.col("n") * F.col("c._size")
        sums = c.join(s, F.expr("c._source <=> s._source and c._class = s._class and not s.done")).groupBy("c._source", "c._class").agg(
            F.sum(amount * F.least(free, F.lit(float(repeats)))).alias("got"),
            F.sum(F.when(free < repeats, amount * free * x).otherwise(0.0)).alias("slope")).alias("g")
        over = F.col("got") - F.col("want")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.nullif("slope", F.lit(0.0))
        fine = F.abs(over) <= close * F.col("want")
        tilt = F.when(fine, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(s.join(g := sums, F.expr("s._source <=> g._source and s._class = g._class"), "left").select(
            "s._source", "s._class", "mean", "source_size", "target", "want",
            *(F.when(F.col("done"), F.col(f"s.{n}")).otherwise(v).alias(n) for n, v in (("tilt", tilt), ("low", low), ("high", high))),
            (F.col("done") | fine).alias("done")), "tilts")
    return _with_limits(sizes, state.select(*key, "mean", "source_size", "target", "tilt"), repeats)


def _rates(sizes: DataFrame, plan: DataFrame, repeats: int) -> DataFrame:
    """``sizes`` with the columns of ``plan``, the whole copies of each document, and the bin of its rounding chance."""
    plan = plan.withColumnsRenamed({"_source": "_p_source", "_class": "_p_class"})
    out = sizes.join(plan, F.expr("_source <=> _p_source and _class = _p_class")).drop("_p_source", "_p_class")
    rate = F.when(F.col("_size") > 0, F.least(F.exp(F.col("tilt") * F.col("_size") / F.col("mean")), F.lit(float(repeats)))).otherwise(0.0)
    out = out.withColumn("rate", rate).withColumn("_whole", F.floor("rate"))
    part = F.col("_chance") - (F.col("rate") - F.col("_whole"))
    return out.withColumn("_bin", F.when(F.col("_whole") < repeats, F.floor((part + 1) * (_BINS // 2))))


def _with_limits(sizes: DataFrame, plan: DataFrame, repeats: int) -> DataFrame:
    """``plan`` with ``limit``: documents of a cell whose bin is at most that get one copy more than their whole ones.

    For each source, size classes are gone through from the largest. Each takes as many bins as bring it
    nearest to the words that its rates leave over, plus what the classes before it took too little or too much.
    """
    bins = _rates(sizes, plan, repeats).where("_size > 0").groupBy("_source", "_class", "_bin").agg(
        F.sum("_size").cast("double").alias("mass"), F.sum((F.col("rate") - F.col("_whole")) * F.col("_size")).alias("rest"))
    classes = bins.groupBy("_source", "_class").agg(
        F.sum("rest").alias("rest"), F.sort_array(F.collect_list(F.when(F.col("_bin").isNotNull(), F.struct("_bin", "mass")))).alias("bins"))
    limits = classes.groupBy("_source").agg(F.sort_array(F.collect_list(F.struct("_class", "rest", "bins")), False).alias("c")).select(
        "_source", F.explode(F.expr("""aggregate(c, named_struct('carry', 0D, 'cuts', cast(array() as array<struct<class:int,limit:bigint>>)),
            (s, x) -> transform(array(aggregate(x.bins, named_struct('sum', 0D, 'limit', -1L, 'over', false),
                    (t, b) -> if(t.over or t.sum + b.mass / 2 > s.carry + x.rest, named_struct('sum', t.sum, 'limit', t.limit, 'over', true),
                                 named_struct('sum', t.sum + b.mass, 'limit', b._bin, 'over', false)))),
                t -> named_struct('carry', s.carry + x.rest - t.sum,
                                  'cuts', concat(s.cuts, array(named_struct('class', x._class, 'limit', t.limit)))))[0]).cuts""")).alias("cut"))
    p, q = plan.alias("p"), limits.alias("q")
    return stored(p.join(q, F.expr("p._source <=> q._source and p._class = q.cut.class"), "left")
                  .select("p.*", F.coalesce("q.cut.limit", F.lit(-1)).alias("limit")), "plan")


def with_copies(sizes: DataFrame, plan: DataFrame, repeats: int = 3) -> DataFrame:
    """``sizes`` with ``source_size``, ``target``, ``rate`` and ``copies`` (0 to ``repeats``) of each document."""
    extra = F.when(F.col("_bin") <= F.col("limit"), 1).otherwise(0)
    return _rates(sizes, plan, repeats).withColumn("copies", F.when(F.col("_size") > 0, F.col("_whole") + extra).otherwise(0).cast("int")) \
        .drop("mean", "tilt", "limit", "_whole", "_bin")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix reads it; rows with 0 copies, such as texts without words, go."""
    rows = docs.select(F.struct("*").alias("_row"))  # no column of theirs can clash with one of the plan's
    sizes = sized(rows, f"_row.`{id_col}`", f"_row.`{text_col}`", f"_row.`{source_col}`")
    plan = mixing_plan(stored(sizes.select("_source", "_size", "_class", "_chance"), "sized"))
    return with_copies(sizes, plan).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("_row.*")
