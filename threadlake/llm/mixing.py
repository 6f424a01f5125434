"""Mix sources to target sizes by repeating or leaving out whole documents.

Every document of a source should appear target / size times: a whole number of copies
and a fraction.  Fractions are settled by pivotal rounding.  Two documents with a fraction
meet, and words move at random from one to the other until one of them is at a whole
number of copies; the chances are such that no document gains or loses on average, and the
words of the source stay the same.  The other goes on to meet the next.  A block of
BLOCK documents leaves one with a fraction, those meet in blocks again, and the last of a
source is rounded to the nearest copy.  So a source misses its target by at most half of
one document; the document that best closes this gap then gains or loses a copy.

Only DataFrame functions run, and no block grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators.ranking import rank_rows
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
_BITS = 6
BLOCK = 1 << _BITS


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``target``.

    Sources in code-point order, null last, get ``weights`` in turn and split ``share`` times all
    sizes by them.  A target stops at ``most`` times its source's size; the excess goes to the
    others by weight until none is above.
    """
    ranked = rank_rows(sources, [F.col("source").isNull(), F.col("source")])
    turn = F.array(*(F.lit(float(w)) for w in weights))[((F.col("rank") - 1) % len(weights)).cast("int")]
    ranked = ranked.withColumns({"weight": turn, "limit": F.col("source_size") * float(most)})
    ranked = materialize(ranked, new_output_dir(sources.sparkSession, "source-weights"))
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, None
    while True:
        # The level is what one unit of weight gets; sources at their limit drop out of the split.
        at_limit = F.col("limit") <= F.col("weight") * level
        held = ranked.agg(F.sum(F.when(at_limit, F.col("limit"))), F.count_if(at_limit),
                          F.sum(F.when(~at_limit, F.col("weight")))).first()
        if held[1] == full or not held[2]:
            break
        level, full = (total - (held[0] or 0)) / held[2], held[1]
    return ranked.select("source", "source_size",
                         F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def _meet(held, unit):
    """One of two units settled at 0 or 1, and the other with what is left."""
    h, u = held["size"], unit["size"]
    to_held = F.least(h * (1 - held["part"]), u * unit["part"])
    to_unit = F.least(h * held["part"], u * (1 - unit["part"]))
    drawn = F.pmod(F.xxhash64(F.lit(17), held["draw"], unit["draw"]), F.lit(1 << 52)) / float(1 << 52)
    gain = drawn * (to_held + to_unit) < to_unit
    held_full, held_empty = h * (1 - held["part"]) <= u * unit["part"], h * held["part"] <= u * (1 - unit["part"])

    def with_part(x, part):
        return F.struct(x["place"].alias("place"), x["size"].alias("size"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"), x["draw"].alias("draw"))

    def done(x, copies):
        return F.struct(x["place"].alias("place"), F.lit(copies).alias("more"))

    settled = F.when(gain, F.when(held_full, done(held, 1)).otherwise(done(unit, 0))).otherwise(
        F.when(held_empty, done(held, 0)).otherwise(done(unit, 1)))
    rest = F.when(gain, F.when(held_full, with_part(unit, unit["part"] - to_held / u))
                  .otherwise(with_part(held, held["part"] + to_held / h))).otherwise(
        F.when(held_empty, with_part(unit, unit["part"] + to_unit / u))
        .otherwise(with_part(held, held["part"] - to_unit / h)))
    return settled, rest


def round_parts(units: DataFrame, out: str) -> DataFrame:
    """place, more (0 or 1) of units with source, place (their rank), size, part and draw."""
    top = units.agg(F.max("place")).first()[0] or 0
    unit = F.struct("place", "size", "part", "draw")
    settled, level = [], 0
    while True:
        level += 1
        blocks = (units.groupBy("source", F.shiftright("place", _BITS * level).alias("block"))
                  .agg(F.sort_array(F.collect_list(unit)).alias("units")))
        start = F.struct(F.col("units")[0].alias("rest"),
                         F.array().cast("array<struct<place:bigint,more:int>>").alias("done"))

        def step(state, x):
            one, rest = _meet(state["rest"], x)
            return F.struct(rest.alias("rest"), F.array_append(state["done"], one).alias("done"))

        folded = F.aggregate(F.slice("units", 2, BLOCK), start, step)
        blocks = materialize(blocks.select("source", folded.alias("f")).select("source", "f.*"),
                             f"{out}/level-{level}")
        settled.append(blocks.select(F.explode("done").alias("d")).select("d.*"))
        units = blocks.select("source", "rest.*")
        if top >> (_BITS * level) == 0:
            break
    last = units.select("place", F.when(F.col("part") >= 0.5, 1).otherwise(0).alias("more"))
    for part in settled:
        last = last.unionByName(part)
    return last


def close_gaps(units: DataFrame) -> DataFrame:
    """``units`` (source, place, size, part, more) with ``more`` turned for at most one per source.

    It is the unit whose turn brings the words taken nearest to the sum of all parts.
    """
    gaps = units.groupBy("source").agg(
        (F.max("part") * F.sum("size") - F.sum(F.col("size") * F.col("more"))).alias("gap"))
    gaps = gaps.withColumnRenamed("source", "_source")
    left = F.abs(F.col("gap") - F.col("size") * (1 - 2 * F.col("more")))
    turned = (units.join(gaps, units["source"].eqNullSafe(gaps["_source"])).where(left < F.abs("gap"))
              .groupBy("source").agg(F.min(F.struct(left.alias("left"), "place"))["place"].alias("place"))
              .select("place", F.lit(1).alias("turn")))
    return (units.join(turned, "place", "left")
            .withColumn("more", F.when(F.col("turn") == 1, 1 - F.col("more")).otherwise(F.col("more")))
            .drop("turn"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """``docs`` with source_size, target and copies (how often the mix takes the document).

    ``docs`` has doc_id, source and size (a number of words, not null).  The result depends on these
    alone, not on the order or the partitions of the rows.  Null is a source of its own;
    documents without words are taken as often as the whole part of their share says.
    """
    out = new_output_dir(docs.sparkSession, "mixing")
    docs = materialize(docs.drop("source_size", "target", "copies")
                       .withColumn("_row", F.monotonically_increasing_id()), f"{out}/documents")
    sources = docs.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    targets = materialize(source_targets(sources, weights, share, most), f"{out}/targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target", wanted.alias("_wanted"))
    same = docs["source"].eqNullSafe(rates["_source"])
    whole = F.floor("_wanted")
    units = (docs.select("_row", "doc_id", "source", "size").where("size > 0").join(rates, same)
             .withColumn("part", F.col("_wanted") - whole).where("part > 0")
             .select("source", F.col("size").cast("double").alias("size"), "part", "_row", "doc_id",
                     F.xxhash64("doc_id", "size").alias("draw")))
    # Long documents meet first, so that a short one is left to be rounded at the end.  Rows alike
    # in all but _row are interchangeable.
    order = [F.col("source"), F.desc("size"), F.col("draw"), F.col("doc_id"), F.col("_row")]
    units = materialize(rank_rows(units, order, "place"), f"{out}/units")
    more = round_parts(units.select("source", "place", "size", "part", "draw"), out)
    rounded = materialize(units.select("_row", "source", "place", "size", "part").join(more, "place"),
                          f"{out}/rounded")
    chosen = close_gaps(rounded).where("more = 1").select("_row", "more")
    return (docs.join(rates, same).join(chosen, "_row", "left")
            .withColumn("copies", (whole + F.coalesce("more", F.lit(0))).cast("int"))
            .drop("_row", "_source", "_wanted", "more"))


def word_count(text: str) -> F.Column:
    """Runs of characters other than ASCII white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
