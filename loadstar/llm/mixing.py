"""Sample documents so that sources, languages and topics get their target shares.

Iterative proportional fitting: the share kept of each cell (source, language, topic)
is scaled to meet the targets of one dimension after the other, until all hold at
once. No document is repeated, so a share never exceeds one; where a target asks for
more text than there is, all of it is kept and the other cells make up the total.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import free_name, stored
from loadstar.llm.token_counts import count_tokens, default_tokenizer
from loadstar.llm.words import bound_batches

DIMENSIONS = ("source", "lang", "topic")
#: Up to so many cells are raked in one process; more are raked as a table.
LOCAL_CELLS = 250_000
#: Raking a table ends when no cell's share moves by more in a round.
SETTLED = 1e-6
#: First pattern that a text contains, by topic.
TOPICS = {
    "legal": r"(?i)\b(licen[cs]ed?|copyright|warranty)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w+",
    "table": r" \| [^|\n]+ \| ",
    "web": r"(?i)https?://|<\w+[^>]*>",
}


def find_topics(texts: pa.Array) -> pa.Array:
    """A coarse topic of each text: the first of :data:`TOPICS` that matches, else prose."""
    # Arrow's patterns take time in proportion to the text, whatever it holds.
    found = [pc.match_substring_regex(texts, pattern).fill_null(False) for pattern in TOPICS.values()]
    return pc.case_when(pa.StructArray.from_arrays(found, list(TOPICS)), *TOPICS, "prose")


def topic(text: Column) -> Column:
    """The topic of a text as a column."""
    return F.arrow_udf(find_topics, "string")(text.cast("string"))


def tempered(totals: dict[str, float], power: float) -> dict[str, float]:
    """Target shares that flatten the present ones: each to a power below one."""
    raised = {k: v ** power for k, v in totals.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(mass: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], rounds: int = 500) -> np.ndarray:
    """The part of each cell to keep, from 0 to 1.

    ``codes`` has a row for each dimension with the cells' values; ``targets`` has the
    tokens wanted of each value.
    """
    kept = np.ones(len(mass))
    for _ in range(rounds):
        before = kept.copy()
        for code, wanted in zip(codes, targets):
            now = np.bincount(code, kept * mass, len(wanted))
            factor = np.divide(wanted, now, out=np.ones_like(wanted), where=now > 0)
            kept = np.minimum(kept * factor[code], 1)
        if np.abs(kept - before).max(initial=0) < 1e-9:
            break
    return kept


def rake_locally(cells: DataFrame, targets: dict[str, dict[str, float]], keep: float, power: float) -> DataFrame:
    """The cells with ``keep_share``, the part of each to keep."""
    table = cells.collect()
    mass = np.array([r["tokens"] for r in table], float)
    codes, wanted = [], []
    for d in DIMENSIONS:
        places: dict[str, int] = {}
        code = np.array([places.setdefault(r[f"_{d}"], len(places)) for r in table], np.int64)
        own = np.bincount(code, mass, len(places))
        shares = targets.get(d) or tempered(dict(zip(places, own.tolist())), power)
        codes.append(code)
        wanted.append(np.array([shares.get(v, 0.0) for v in places]) * keep * mass.sum())
    kept = rake(mass, np.array(codes), wanted)
    return F.broadcast(cells.sparkSession.createDataFrame(
        [(*(r[f"_{d}"] for d in DIMENSIONS), float(k)) for r, k in zip(table, kept)],
        ", ".join(f"_{d} string" for d in DIMENSIONS) + ", keep_share double"))


def rake_table(cells: DataFrame, targets: dict[str, dict[str, float]], keep: float, power: float,
               rounds: int = 500) -> DataFrame:
    """The same as :func:`rake_locally` for any number of cells, in a few Spark jobs for each round."""
    total = cells.agg(F.sum("tokens")).first()[0]
    wanted = {}
    for d in DIMENSIONS:
        if targets.get(d):
            shares = cells.sparkSession.createDataFrame(
                [(v, float(share)) for v, share in targets[d].items()], f"_{d} string, share double")
        else:
            raised = cells.groupBy(f"_{d}").agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
            shares = raised.withColumn("share", F.col("share") / raised.agg(F.sum("share")).first()[0])
        wanted[d] = stored(shares.select(f"_{d}", (F.col("share") * keep * total).alias("wanted")), "mix-targets")
    kept = cells.withColumn("keep_share", F.lit(1.0))
    for _ in range(rounds):
        after = kept.withColumn("before", F.col("keep_share"))
        for d in DIMENSIONS:
            now = after.groupBy(f"_{d}").agg(F.sum(F.col("keep_share") * F.col("tokens")).alias("now"))
            factors = now.join(wanted[d], f"_{d}", "left").select(f"_{d}", F.when(
                F.col("now") > 0, F.coalesce("wanted", F.lit(0.0)) / F.col("now")).otherwise(1.0).alias("factor"))
            after = after.join(factors, f"_{d}").withColumn(
                "keep_share", F.least(F.col("keep_share") * F.col("factor"), F.lit(1.0))).drop("factor")
        after = stored(after, "mix-shares")
        kept = after.drop("before")
        if after.agg(F.max(F.abs(F.col("keep_share") - F.col("before")))).first()[0] < SETTLED:
            break
    return kept.drop("tokens")


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.7,
        power: float = 0.7, seed: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """Sample about ``keep`` of all tokens so that they meet the targets.

    ``targets`` has shares by value for ``source``, ``lang`` and ``topic``; a dimension
    without them gets its present shares, flattened by ``power``. Values without a
    target, if others have one, are dropped. Null is a value of its own. Returns the
    columns of ``docs`` and ``keep_share``, the probability that a document of its
    cell is kept. The choice depends on ``doc_id`` and ``seed`` only, so repeated rows
    stay or go together; a null ``doc_id`` counts as one more id. Each text counts an
    end token; without ``tokenizer_path``, the tokenizer in ``TOKENIZER_DIR`` is used.
    """
    bound_batches(docs.sparkSession)
    named = {f"_{d}": F.coalesce(F.col(d).cast("string"), F.lit("(null)")) for d in ("source", "lang")}
    # Topics are found by the same workers that count tokens.
    counted = count_tokens(docs.select("doc_id", "text", *(c.alias(name) for name, c in named.items())),
                           tokenizer_path or default_tokenizer(), carry=list(named), derive={"_topic": find_topics})
    cell = [*named, "_topic"]
    cells = counted.groupBy(*cell).agg(F.sum(F.col("n_tokens") + 1).alias("tokens")).checkpoint()
    shares = (rake_locally if cells.count() <= LOCAL_CELLS else rake_table)(cells, targets or {}, keep, power)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    docs = docs.drop("keep_share")
    own = {name: free_name(name, docs.columns) for name in cell}
    marked = docs.select("*", *(c.alias(own[name]) for name, c in {**named, "_topic": topic(F.col("text"))}.items()))
    return (marked.join(shares.withColumnsRenamed(own), list(own.values()))
            .where(draw < F.col("keep_share")).select(*docs.columns, "keep_share"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of ``documents`` in which frequent sources, languages and topics weigh less."""
    return mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
