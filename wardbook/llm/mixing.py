"""Mixing sources to target weights, with documents that may belong to several sources.

Documents are summed up by membership pattern, the set of sources they belong to. A
min-cost flow then routes words from patterns to the sources' quotas: the first use of a
pattern's words costs little, every repetition more, so nothing is repeated while unused
words can fill a quota. Last, each pattern's words are dealt to its documents: whole
repetitions for all, and the rest in an order drawn from a seed, the last document of it
in part. Reruns with the same seed agree.

The flow runs on one row per pattern; documents stay distributed throughout.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import work

DRAWS = 1 << 16


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float,
            repeats: int) -> dict[str | None, float]:
    """Words each source should give.

    ``share`` times all words are dealt by weight. No source gives more than ``repeats``
    times its own words; what it can't give is dealt again among the others.
    """
    full: dict[str | None, float] = {}
    left, total = dict(sizes), share * sum(sizes.values())
    while left:
        rest, weight = total - sum(full.values()), sum(weights[s] for s in left)
        over = [s for s in left if rest * weights[s] / weight > repeats * sizes[s]]
        if not over:
            return full | {s: rest * weights[s] / weight for s in left}
        for s in over:
            full[s] = float(repeats * left.pop(s))
    return full


def route(patterns: dict[str, tuple[list, int]], quotas: dict[str | None, int],
          repeats: int) -> dict[str, int]:
    """Words to take from each pattern so that the quotas are met at least cost.

    ``patterns``: sources and words of each. The k-th use of a word costs k. Shortest
    paths with potentials, so the flow stays the cheapest for its amount.
    """
    arcs: list[list] = []  # to, room, cost
    out: dict[tuple, list[int]] = {}

    def connect(a: tuple, b: tuple, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    start, end, uses = ("start",), ("end",), {}
    for name, (sources, words) in patterns.items():
        for k in range(1, repeats + 1):
            uses.setdefault(name, []).append(len(arcs))
            connect(start, ("pattern", name), words, k)
        for source in sources:
            connect(("pattern", name), ("source", source), repeats * words, 0)
    for source, quota in quotas.items():
        connect(("source", source), end, quota, 0)
    height = dict.fromkeys(out, 0)
    while True:
        cost, via, queue, tie = {start: 0}, {}, [(0, 0, start)], 0
        while queue:
            so_far, _, node = heapq.heappop(queue)
            if so_far > cost[node]:
                continue
            for i in out.get(node, ()):
                to, room, price = arcs[i]
                ahead = so_far + price + height[node] - height[to]
                if room > 0 and ahead < cost.get(to, ahead + 1):
                    cost[to], via[to], tie = ahead, i, tie + 1
                    heapq.heappush(queue, (ahead, tie, to))
        if end not in cost:
            break
        most = max(cost.values())
        for node in height:
            height[node] += cost.get(node, most)
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return {name: sum(arcs[i ^ 1][1] for i in ways) for name, ways in uses.items()}


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of each source; a document counts for all of its sources."""
    rows = (sized.select(F.explode("sources").alias("source"), "size")
            .groupBy("source").agg(F.sum("size").alias("size")).collect())
    return {r.source: r.size for r in rows}


def take_words(sized: DataFrame, quotas: dict[str | None, float], repeats: int = 2,
               seed: int = 17, rows: DataFrame | None = None) -> DataFrame:
    """``sized`` with the column ``taken``: the words that the mix takes of each document.

    ``rows``: the same documents with more columns, to return instead of ``sized``. Only a
    few of them are shuffled.

    ``sized`` needs ``doc_id``, ``size`` (words) and ``sources`` (array of names, null being
    one); a document without sources or words gives none. No document gives more than
    ``repeats`` times its size. Rows with the same ``doc_id`` are drawn together and stay
    separate rows. An empty table gives an empty result.
    """
    def draw(frame: DataFrame) -> DataFrame:
        return frame.withColumn("pattern", F.to_json(F.struct(
            F.array_sort(F.array_distinct("sources")).alias("sources")), {"ignoreNullFields": "false"})
        ).withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(DRAWS)))

    rows = sized if rows is None else rows
    drawn = draw(sized)
    sums = drawn.groupBy("pattern", "draw").agg(
        F.sum("size").alias("words"), F.any_value("sources").alias("sources"))
    sums = work.written(sums, "draws")
    patterns = sums.groupBy("pattern").agg(F.sum("words").alias("words"),
                                           F.any_value("sources").alias("sources")).collect()
    flow = route({r.pattern: (sorted(set(r.sources or []), key=lambda s: (s is None, s or "")),
                              r.words) for r in patterns if r.words},
                 {s: round(q) for s, q in quotas.items()}, repeats)
    plan = [(r.pattern, flow.get(r.pattern, 0) // r.words if r.words else 0,
             flow.get(r.pattern, 0) % r.words if r.words else 0) for r in patterns]
    # Arrow tables become DataFrames without Python workers, which lists would need.
    plan = sized.sparkSession.createDataFrame(pa.table(
        list(zip(*plan, strict=True)) or [[], [], []], schema=pa.schema(
            [("pattern", pa.string()), ("whole", pa.int64()), ("rest", pa.int64())])))
    before = Window.partitionBy("pattern").orderBy("draw").rowsBetween(
        Window.unboundedPreceding, -1)
    edge = (sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(plan, "pattern")
            .where((F.col("before") <= F.col("rest"))
                   & (F.col("rest") < F.col("before") + F.col("words")))
            .select("pattern", "whole", "rest", F.col("draw").alias("edge"), "before"))
    # One row for each pattern, like the plan above.
    edge = sized.sparkSession.createDataFrame(edge.toArrow())
    joined = draw(rows).join(F.broadcast(edge), "pattern", "left")
    within = Window.partitionBy("pattern").orderBy(
        F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at_edge = joined.where("draw = edge").withColumn("room", F.col("rest") - F.col("before")
                                                     - F.coalesce(F.sum("size").over(within),
                                                                  F.lit(0)))
    others = joined.where("edge is null or draw <> edge").withColumn(
        "room", F.when(F.col("draw") < F.col("edge"), F.col("size")).otherwise(0).cast("long"))
    part: Column = F.least(F.greatest("room", F.lit(0)), F.col("size"))
    taken = F.coalesce(F.col("whole") * F.col("size") + part, F.lit(0)).cast("long")
    return at_edge.unionByName(others).select(*rows.columns, taken.alias("taken"))
