"""Mix sources to target weights: a token budget for every leaf of a source tree.

The budget is handed down the tree by the weights. What a branch can't fill, even by
repeating its texts as often as allowed, goes to its siblings first and to the siblings of
its parent only when those are full. Each leaf then gives the first tokens of a seeded order
of its documents; a leaf that must give more than it has repeats whole epochs first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.scratch import Scratch

#: Form of a text by its length in characters: the top level of the tree.
FORMS = (("short", 1_000), ("article", 10_000), ("book", None))
WEIGHTS = {
    "form": {"short": 0.2, "article": 0.5, "book": 0.3},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
MAX_EPOCHS = 4
SEED = 17
#: Ranges of the seeded order per leaf; only one of them per leaf is ever ranked row by row.
RANGES = 4096


def leaf_budgets(
    available: Mapping[tuple, int], weights: Sequence[Mapping], total: float, max_epochs: float
) -> dict[tuple, float]:
    """Tokens for each leaf of the tree, given the tokens it has.

    ``available`` maps a path, one name per level, to its tokens. ``weights`` holds one
    mapping from name to weight per level. A name without a weight keeps its share of the
    node's tokens, and the weights divide what is left; on a level without any weights all
    names count the same. A node's budget goes to its children by weight; children that are
    full hand their rest to the others, and only what no child can take goes back up.
    """
    budgets: dict[tuple, float] = {}
    room: dict[tuple, float] = defaultdict(float)
    below: dict[tuple, set[tuple]] = defaultdict(set)
    for leaf, n in available.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] += n * max_epochs
            below[leaf[: depth - 1]].update([leaf[:depth]] if depth else [])

    def share(path: tuple, amount: float) -> None:
        if len(path) == len(weights):
            budgets[path] = amount
            return
        level = weights[len(path)]
        children = sorted(below[path], key=str)
        space = {c: room[c] for c in children}
        given = dict.fromkeys(children, 0.0)
        parts = dict.fromkeys(children, 1.0)
        if level:
            others = {c: space[c] / sum(space.values()) for c in children if c[-1] not in level}
            listed = sum(level[c[-1]] for c in children if c not in others) or 1.0
            parts = {c: others[c] if c in others else level[c[-1]] / listed * (1 - sum(others.values())) for c in children}
        for weight in (parts, dict.fromkeys(children, 1.0)):
            while amount > 1e-6:
                open_ = {c: weight[c] for c in children if space[c] - given[c] > 1e-6 and weight[c] > 0}
                if not open_:
                    break
                scale, rest = amount / sum(open_.values()), 0.0
                for c, w in open_.items():
                    part = min(w * scale, space[c] - given[c])
                    given[c] += part
                    rest += w * scale - part
                amount = rest
        for c in children:
            share(c, given[c])

    share((), min(total, room[()]))
    return budgets


def whole_budget(available: Mapping[tuple, int], weights: Sequence[Mapping]) -> float:
    """The least number of tokens that meets the weights and leaves no text out.

    Branches that have less than their weight asks for are repeated instead. Names with
    weight 0 are left out.
    """
    total = sum(available.values())
    budgets = leaf_budgets(available, weights, total, 1e9)
    return max((n * total / budgets[leaf] for leaf, n in available.items() if budgets[leaf] > 1e-6), default=0.0)


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping],
    tokens: str,
    share: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Rows of ``docs`` chosen so that tokens follow the weights, with a column ``epochs``.

    ``levels`` are the columns that make up the tree, top first; ``tokens`` is the column
    with a row's token count, where null counts as 0. The result holds about ``share`` times
    all tokens; by default as many as it takes to use every text at least once. ``epochs``
    tells how often to use a row: whole passes of its leaf, and one more for the rows at the
    start of the leaf's seeded order. A leaf's last row is used if at least half of it fits
    the budget. Null is a name of its own on each level. Rows without tokens are never
    needed. An ``epochs`` column of ``docs`` is replaced. The driver holds one number per leaf.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    names = [f"__level_{i}" for i in range(len(levels))]
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed = docs.select(
        "*",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)],
        F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("__tokens"),
        place.alias("__place"),
    ).withColumn("__range", F.floor(F.pmod("__place", F.lit(1 << 40)) / ((1 << 40) // RANGES)).cast("int"))

    ranges = scratch.table(keyed.groupBy(*names, "__range").agg(F.sum("__tokens").alias("n")))
    leaves = ranges.groupBy(*names).agg(F.sum("n").alias("n")).collect()
    available = {tuple(r)[:-1]: r.n for r in leaves if r.n}
    tree = [weights.get(c, {}) for c in levels]
    total = whole_budget(available, tree) if share is None else share * sum(available.values())
    budgets = leaf_budgets(available, tree, total, max_epochs)
    rows = [(*leaf, int(b // available[leaf]), float(b % available[leaf])) for leaf, b in budgets.items()]
    schema = ", ".join([f"{n} string" for n in names] + ["__whole int", "__rest double"])
    plan = docs.sparkSession.createDataFrame(rows, schema)

    before = F.sum("n").over(Window.partitionBy(*names).orderBy("__range")) - F.col("n")
    cut = (
        ranges.withColumn("__before", before)
        .join(plan, names)
        .select(*names, "__range", "__before", "n", "__whole", "__rest")
    )
    # One range per leaf holds the cut; only its rows are put in order.
    edge = cut.where((F.col("__before") < F.col("__rest")) & (F.col("__before") + F.col("n") > F.col("__rest")))
    order = Window.partitionBy(*names).orderBy("__place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = edge.select(*names, F.col("__range").alias("__cut"), (F.col("__rest") - F.col("__before")).alias("__left"))
    edge = scratch.table(edge)
    last = (
        keyed.select(*names, "__range", "__place", "doc_id", "__tokens")
        .join(edge, names)
        .where("__range = __cut")
        .withColumn("__earlier", F.coalesce(F.sum("__tokens").over(order), F.lit(0)))
        .where("__earlier + __tokens / 2 < __left")
        .groupBy(*names)
        .agg(F.max("__place").alias("__last"))
    )
    end = cut.where("__before < __rest").groupBy(*names).agg(F.max("__range").alias("__end"))
    plan = plan.join(end, names, "left").join(edge.drop("__left"), names, "left").join(last, names, "left")
    plan = scratch.table(plan)
    beyond = F.col("__end").isNull() | (F.col("__range") > F.col("__end"))
    beyond |= F.coalesce(F.col("__range") == F.col("__cut"), F.lit(False)) & (
        F.col("__last").isNull() | (F.col("__place") > F.col("__last"))
    )
    chosen = keyed.where("__tokens > 0").join(plan, names)
    chosen = chosen.withColumn("__epochs", F.col("__whole") + (~beyond).cast("int")).where("__epochs > 0")
    return chosen.select(*[F.col(f"`{c}`") for c in docs.columns if c != "epochs"], F.col("__epochs").alias("epochs"))


def with_form(docs: DataFrame) -> DataFrame:
    """Add ``form`` by length and ``tokens``, the number of words, to documents; columns of these names are replaced."""
    length = F.length(F.coalesce("text", F.lit("")))
    form = F.lit(FORMS[-1][0])
    for name, most in reversed(FORMS[:-1]):
        form = F.when(length < most, name).otherwise(form)
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")) - (F.trim(F.coalesce("text", F.lit(""))) == "").cast("int")
    return docs.withColumn("form", form).withColumn("tokens", words)


def mix_documents(docs: DataFrame, share: float | None = None) -> DataFrame:
    """Documents mixed by form, language and source with the default weights."""
    return mix(with_form(docs), ["form", "lang", "source"], WEIGHTS, "tokens", share)


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture drawn from the whole ``documents`` table: which documents, how often."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "form", "lang", "source", "tokens", "epochs")
