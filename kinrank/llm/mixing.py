"""Mixing overlapping sources to target shares: a small flow problem decides how often documents repeat."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kinrank.llm.frames import WORD_PATTERN, column, free_name, row_hash
from kinrank.session import checkpoint_dir

#: Cost per word of taking a document for the first, second and third time. They rise, so that no document repeats
#: while another that could serve the same source has not been taken as often.
REPEAT_COSTS = (0, 1, 3)


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null; counted without building the list of words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN + "+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], total: int, weights: tuple[int, ...] = (1, 2, 3),
                   most_repeats: int = len(REPEAT_COSTS)) -> dict[str | None, float]:
    """Words wanted of each source: ``total`` words shared by weight, none above ``most_repeats`` times its source.

    Sources take the weights in turn, in the order of their names by code
    point, null last. What a limited source cannot take is shared anew by
    weight among the others, until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_sources = {}, float(total), list(order)
    while open_sources:  # each round closes a source or ends
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > most_repeats * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_sources}
        for s in full:
            targets[s] = float(most_repeats * sizes[s])
            left -= targets[s]
            open_sources.remove(s)
        left = max(left, 0.0)
    return targets


def cheapest_flow(capacity: list[int], members: list[list[int]], quota: list[int],
                  costs: tuple[int, ...] = REPEAT_COSTS) -> list[dict[int, int]]:
    """Words that each group of documents gives to each source: as many as the quotas take, at least cost.

    Group ``g`` can give ``capacity[g]`` words at each of the rising ``costs``,
    to the sources in ``members[g]``. Successive shortest paths over the groups
    and sources, both few, never over documents.
    """
    end = 1 + len(capacity) + len(quota)
    edges: list[list[int]] = []  # to, room, cost; the reverse of edge e is e ^ 1
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for node, edge in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            leaving[node].append(len(edges))
            edges.append(edge)

    for g, size in enumerate(capacity):
        for cost in costs:
            connect(0, 1 + g, size, cost)
        for s in members[g]:
            connect(1 + g, 1 + len(capacity) + s, size * len(costs), 0)
    for s, wanted in enumerate(quota):
        connect(1 + len(capacity) + s, end, wanted, 0)
    while True:
        best, came, queue = {0: 0}, {}, deque([0])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                to, room, cost = edges[e]
                if room and best[node] + cost < best.get(to, float("inf")):
                    best[to], came[to] = best[node] + cost, e
                    queue.append(to)
        if end not in came:
            break
        path, node = [], end
        while node:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    given: list[dict[int, int]] = [{} for _ in capacity]
    for g in range(len(capacity)):
        for e in leaving[1 + g]:
            if e % 2 == 0 and edges[e ^ 1][1]:
                given[g][edges[e][0] - 1 - len(capacity)] = edges[e ^ 1][1]
    return given


def flow_by_part(capacity: list[int], members: list[list[int]], quota: list[int]) -> list[dict[int, int]]:
    """What :func:`cheapest_flow` gives, solved apart for each set of sources that overlap, directly or through others."""
    root = list(range(len(quota)))

    def find(s: int) -> int:
        while root[s] != s:
            root[s] = s = root[root[s]]
        return s

    for own in members:
        for s in own[1:]:
            root[find(s)] = find(own[0])
    groups: dict[int, list[int]] = {}
    for g, own in enumerate(members):
        groups.setdefault(find(own[0]), []).append(g)
    given: list[dict[int, int]] = [{} for _ in capacity]
    for part in groups.values():
        sources = sorted({s for g in part for s in members[g]})
        place = {s: i for i, s in enumerate(sources)}
        flow = cheapest_flow([capacity[g] for g in part], [[place[s] for s in members[g]] for g in part], [quota[s] for s in sources])
        for g, to in zip(part, flow, strict=True):
            given[g] = {sources[i]: words for i, words in to.items()}
    return given


def _reached(sums: DataFrame, wanted: DataFrame) -> list[Row]:
    """``(pattern, part, rest)``: the part in which a pattern's words, summed part by part, pass those wanted of it.

    ``rest`` is what is wanted beyond the parts before.
    """
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    passed = sums.withColumn("so_far", so_far).join(wanted, "pattern").where("so_far > rest")
    return passed.groupBy("pattern").agg(F.min(F.struct(
        "part", (F.col("rest") - F.col("so_far") + F.col("size")).alias("rest"))).alias("at")).select("pattern", "at.*").collect()


def mix_sources(docs: DataFrame, sources: Column, size: Column, seed: int = 11, weights: tuple[int, ...] = (1, 2, 3),
                into: str = "mix", tolerance: float = 0.001) -> tuple[DataFrame, dict[str | None, tuple[int, float]]]:
    """``docs`` with a column ``into`` of ``(size, times)``, and each source's words and target.

    ``times`` is how often the mix takes the document. ``sources`` lists the
    sources that a document belongs to (a null or empty list: one without a
    name); documents with the same list form a pattern. A flow of least cost
    routes the patterns' words to the targets of :func:`source_targets`. Within
    a pattern all documents are taken equally often, and some once more: those
    with the lowest hash of seed and row, and then the one that fits best what
    is still missing, until that is at most ``tolerance`` of the words wanted or
    no document fits. The driver gets sums per pattern, nothing per document.
    Rows equal in all columns are taken equally often, documents without words
    never. ``into`` must not be a column of ``docs``.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(sources))
    pattern = F.to_json(F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string"))), {"ignoreNullFields": "false"})
    draw = row_hash(docs, F.lit(seed))
    sized = docs.withColumn(into, F.struct(pattern.alias("pattern"), draw.alias("draw"), size.cast("long").alias("size")))
    # Two digits of the hash: sums by the first find the part to look into, sums by the second the place in it.
    first, second = F.col("draw").bitwiseAND(0xFFF).cast("int"), F.shiftright("draw", 12).bitwiseAND(0xFFFF).cast("int")
    rows = sized.select(column(into)["pattern"].alias("pattern"), column(into)["draw"].alias("draw"), column(into)["size"].alias("size"))
    checkpoint_dir(spark)
    sums = rows.groupBy("pattern", first.alias("part")).agg(F.sum("size").alias("size")).checkpoint()
    patterns = sorted((r["pattern"], r["size"]) for r in sums.groupBy("pattern").agg(F.sum("size").alias("size")).collect())
    members, sizes = [json.loads(p) for p, _ in patterns], {}
    for own, (_, words) in zip(members, patterns, strict=True):
        for s in own:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, sum(words for _, words in patterns), weights)
    order = list(targets)
    place = {s: i for i, s in enumerate(order)}
    given = flow_by_part([words for _, words in patterns], [[place[s] for s in own] for own in members],
                          [round(targets[s]) for s in order])
    plan = {p: [*divmod(sum(to.values()), words)] if words else [0, 0] for (p, words), to in zip(patterns, given, strict=True)}

    def table(rows: list, *fields: str) -> DataFrame:
        return spark.createDataFrame(rows, "pattern string, " + ", ".join(f"{f} long" for f in fields))

    found = _reached(sums, table([(p, rest) for p, (_, rest) in plan.items()], "rest"))
    part = {r["pattern"]: r["part"] for r in found}
    inner = rows.join(table(list(part.items()), "within"), "pattern").where(first == F.col("within"))
    found = _reached(inner.groupBy("pattern", second.alias("part")).agg(F.sum("size").alias("size")),
                     table([(r["pattern"], r["rest"]) for r in found], "rest"))
    last = {r["pattern"]: r["part"] for r in found}
    missing = {r["pattern"]: r["rest"] for r in found}
    single: dict[str, list[int]] = {p: [] for p in plan}

    def cuts() -> DataFrame:  # one row per pattern, and the patterns are on the driver already
        return F.broadcast(spark.createDataFrame(
            [(p, times, part.get(p, 0), last.get(p, 0), missing.get(p, 0), single[p]) for p, (times, _) in plan.items()],
            "pattern string, times long, cut_first int, cut_second int, missing long, single array<long>"))

    def more(draw: Column, of: Callable[[str], Column]) -> Column:
        a, b = draw.bitwiseAND(0xFFF), F.shiftright(draw, 12).bitwiseAND(0xFFFF)
        return (a < of("cut_first")) | ((a == of("cut_first")) & (b < of("cut_second"))) | F.array_contains(of("single"), draw)

    while any(n > tolerance * sum(to.values()) for n, to in zip((missing.get(p, 0) for p in plan), given, strict=True)):
        miss = F.abs(F.col("size") - F.col("missing"))
        fitting = rows.join(cuts(), "pattern").where(~more(F.col("draw"), F.col) & (miss < F.col("missing"))).groupBy(
            "pattern").agg(F.min(F.struct(miss.alias("miss"), "draw", "size")).alias("best")).select("pattern", "best.*").collect()
        if not fitting:
            break
        for r in fitting:
            single[r["pattern"]].append(r["draw"])
            missing[r["pattern"]] -= r["size"]
    plan_name = free_name(sized, "plan")
    plan_of = F.broadcast(cuts().select(F.struct("*").alias(plan_name)))
    row, of = column(into), column(plan_name)
    times = F.when(row["size"] > 0, of["times"] + more(row["draw"], lambda name: of[name]).cast("long")).otherwise(F.lit(0))
    mixed = sized.join(plan_of, row["pattern"] == of["pattern"]).select(
        *(column(c) for c in docs.columns), F.struct(row["size"].alias("size"), times.alias("times")).alias(into))
    return mixed, {s: (sizes[s], targets[s]) for s in order}


def source_mix(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words the mix takes of every document of ``docs``.

    Each document belongs to its own ``source`` alone; a null text has size 0.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"),
                        F.xxhash64("text").alias("text_hash")).checkpoint()
    mixed, sources = mix_sources(sized, F.array("source"), F.col("words"))
    facts = F.broadcast(docs.sparkSession.createDataFrame(  # one row per source
        [(s, *of) for s, of in sources.items()], "name string, source_size long, target double"))
    return mixed.join(facts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", F.col("words").alias("size"), "source_size", "target", (F.col("words") * F.col("mix.times")).alias("taken"))
