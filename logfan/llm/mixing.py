"""Mix documents so that sources, languages and topics have chosen shares of the tokens.

Iterative proportional fitting: documents fall into cells (source, language, topic); the
cells' token weights are scaled to one marginal after the other until all three agree.
Each document is then drawn as often as its cell's weight asks for.  Only the table of
cells is iterated, never documents.

Topics are learned from the corpus: texts with similar words form a topic.  Every text takes
part in learning them.  Texts are split once, into counts of hashed words, which are all that
the rounds of clustering read.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfan.sources.work import checkpoint_frame, new_run_dir

DIMENSIONS = ("source", "lang", "topic")
NONE = "(none)"
SPACES = "".join(map(chr, (0x20, *range(0x09, 0x0E))))
#: Up to so many cells are fitted in one partition.
ONE_PARTITION = 100_000
#: Rounds of fitting between two looks at the remaining gap.
ROUNDS_AT_ONCE = 5
#: Words are counted in so many hashed bins to compare texts by topic.
BINS = 1 << 12
#: Texts whose words one task compares at a time.
TEXTS_A_TASK = 10_000


def _words(text: Column) -> Column:
    """The words of a text; one empty word if it has none."""
    return F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))), r"[\x20\x09-\x0D]+")


def learn_topics(texts: DataFrame, n_topics: int, seed: int) -> PipelineModel | None:
    """Group all texts (columns ``counts``, ``chance``) by their vocabulary; None without texts.

    Common words weigh little, and texts of any length compare alike.
    """
    n_texts = texts.count()
    if not n_texts:
        return None
    weigh = IDF(inputCol="counts", outputCol="weights", minDocFreq=2).fit(texts)
    scale = Normalizer(inputCol="weights", outputCol="place")
    # Dealt out and sorted by chance, so that the same texts give the same topics however they are stored.
    dealt = texts.repartition(-(-n_texts // TEXTS_A_TASK), "chance").sortWithinPartitions("chance")
    # Clustering starts from its input several times, and each time would deal the texts out again.
    dealt = dealt.select("counts").persist(StorageLevel.DISK_ONLY)
    places = scale.transform(weigh.transform(dealt)).select("place")
    groups = KMeans(k=n_topics, featuresCol="place", predictionCol="group", seed=seed, solver="row").fit(places)
    dealt.unpersist()
    return PipelineModel([weigh, scale, groups])


def fit_weights(
    cells: DataFrame, targets: Mapping[str, Mapping[str, float]], power: float, tolerance: float, max_rounds: int
) -> DataFrame:
    """Adds ``weight`` to the cells: token shares that agree with the target of every dimension."""
    over = {d: Window.partitionBy(d) for d in DIMENSIONS}
    fitted = cells
    for d in DIMENSIONS:
        if d in targets:
            given = F.create_map(*(F.lit(x) for pair in targets[d].items() for x in pair)) if targets[d] else F.create_map()
            wanted = F.coalesce(given[F.col(d)], F.lit(0.0)).cast("double")
        else:
            wanted = F.pow(F.sum("tokens").over(over[d]), F.lit(power))
        fitted = fitted.withColumn(f"target_{d}", wanted)
    fitted = fitted.withColumn("weight", F.col("tokens").cast("double"))
    # A target counts once for each value, so its total is taken over distinct values.
    totals = {}
    fitted = checkpoint_frame(fitted)
    for d in DIMENSIONS:
        totals[d] = fitted.select(d, f"target_{d}").distinct().agg(F.sum(f"target_{d}")).first()[0] or 1.0
    fitted = fitted.withColumns({f"target_{d}": F.col(f"target_{d}") / totals[d] for d in DIMENSIONS})

    # Few cells fit into one partition, where a round needs no shuffle.
    small = fitted.count() <= ONE_PARTITION
    fitted = fitted.coalesce(1) if small else fitted
    worst, last = 0.0, float("inf")
    for _ in range(0, max_rounds, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            fitted = fitted.withColumn("gap", F.lit(0.0))
            for d in DIMENSIONS:
                gap = F.greatest("gap", F.abs(F.col("held") - F.col(f"target_{d}")))
                scaled = F.when(F.col("held") > 0, F.col("weight") * F.col(f"target_{d}") / F.col("held")).otherwise(0.0)
                fitted = fitted.withColumn("held", F.sum("weight").over(over[d])).withColumns({"gap": gap, "weight": scaled})
        fitted = checkpoint_frame(fitted.drop("held"))
        fitted = fitted.coalesce(1) if small else fitted
        worst = fitted.agg(F.max("gap")).first()[0] or 0.0
        if worst <= tolerance or worst > 0.995 * last:
            break
        last = worst
    if worst > tolerance:
        warnings.warn(f"the targets can't all be met: a share misses its target by up to {worst:.2%}", stacklevel=3)
    return fitted.select(*DIMENSIONS, "tokens", "weight")


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    power: float = 0.5,
    size: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_rounds: int = 200,
    topic: Column | None = None,
    n_topics: int = 20,
) -> DataFrame:
    """Draw documents so that each source, language and topic gets its share of the tokens.

    Needs the columns ``doc_id``, ``text``, ``source`` and ``lang``.  ``targets`` maps
    ``source``, ``lang`` or ``topic`` to the wanted share of each value; values it leaves
    out get nothing.  A dimension without targets gets its token counts raised to ``power``,
    which lifts rare values.  Together the drawn documents have about ``size`` times the
    input's tokens.  If no weights meet all targets (a value occurs only with unwanted
    ones), fitting stops when it no longer improves, at the latest after ``max_rounds``, and a
    warning names the largest gap.

    ``topic`` names each document's topic, for example a column of labels.  Without it,
    ``n_topics`` topics are learned from all documents with words.

    Returns the drawn rows: ``copies`` (how often to use the document), ``expected`` (its
    mean over all seeds), ``topic``, ``n_tokens`` (words) and ``row``, a struct of all input
    columns.  A null source or language is a value of its own, ``(none)``.  Documents without words
    are never drawn.  Draws depend on doc_id, text and ``seed`` alone, so a rerun repeats them, and
    documents that share an id or have none are drawn each on its own.  Rows equal in both are
    drawn alike.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "mixture")
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    chance = F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    texts = documents.select(
        row.alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit(NONE)).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit(NONE)).alias("lang"),
        (F.lit("") if topic is None else F.coalesce(topic.cast("string"), F.lit(NONE))).alias("topic"),
        chance.alias("chance"),  # here, so that the join needs no text for it
        _words(F.col("text")).alias("words"),
    )
    if topic is None:
        texts = HashingTF(inputCol="words", outputCol="counts", numFeatures=BINS).transform(texts)
    counts = ["counts"] if topic is None else []
    n_tokens = F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words")).cast("long")
    sized = texts.select("row", "source", "lang", "topic", n_tokens.alias("n_tokens"), "chance", *counts)
    sized.write.option("compression", "zstd").parquet(folder)  # texts are split into words only once
    sized = spark.read.schema(sized.schema).parquet(folder).where("n_tokens > 0")
    if topic is None:
        model = learn_topics(sized.select("counts", "chance"), n_topics, seed)
        if model is not None:
            sized = model.transform(sized).withColumn("topic", F.col("group").cast("string"))
        sized = sized.select("row", "source", "lang", "topic", "n_tokens", "chance")
    cells = sized.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    weights = fit_weights(checkpoint_frame(cells), targets or {}, power, tolerance, max_rounds)
    total = weights.agg(F.sum("tokens")).first()[0] or 0
    rates = weights.select(*DIMENSIONS, (F.col("weight") * (size * total) / F.col("tokens")).alias("expected"))
    copies = F.floor("expected") + (F.col("chance") < F.col("expected") - F.floor("expected")).cast("long")
    return (
        sized.join(rates, list(DIMENSIONS))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("copies", "expected", "topic", "n_tokens", "row")
    )
