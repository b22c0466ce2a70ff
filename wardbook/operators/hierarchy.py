"""Supervisor hierarchies as iterated joins.

Two kinds of work:

* ``accept_with_supervisors``: the rank rules for rows that arrive one after
  another, where a row may only use a supervisor accepted at a lower ``seq``.
  Rejections cascade down the hierarchy. Every decision depends only on rows
  with a lower ``seq``, so there is one outcome, that of applying the rows
  serially. Long chains are settled by pointer doubling.

* ``reporting_chain`` / ``staff_below``: climbing ``supervisor_id``
  pointers by pointer doubling (each round squares the jump), so a chain of
  depth d costs log2(d) rounds of joins, never one self-join per level and
  never an employee x ancestor pair list. Cycles in dirty data are detected
  and handled exactly.

Each round's state is written to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.config import new_output_dir
from wardbook.operators.rules import Rule, first_failure


BEFORE_ALL = -(1 << 62)  # stands for the seq of rows stored earlier


def _cut(df: DataFrame) -> DataFrame:
    """``df`` written and read back, which ends its lineage and shows its true size.

    A checkpoint would keep the size estimated for its joins, which grows with every round.
    """
    folder = new_output_dir(df.sparkSession, "hierarchy")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# --- supervisor rules in arrival order -------------------------------------------

LAST = (1 << 62)  # later than every seq


def _rank_fits(supervisor_rank: Column) -> Column:
    return (F.when(F.col("emp_rank") == 0, supervisor_rank == 1)
            .when(F.col("emp_rank") == 1, supervisor_rank == 2).otherwise(F.lit(True)))


def _supervisors(versions: DataFrame, replace: bool) -> DataFrame:
    """Which version of an employee a row finds, by the row's ``seq``: one after ``_from``,
    up to ``_until``. ``_else`` is the version it finds if that one turns out refused.

    Without ``replace`` the first version counts and only the first two are looked at;
    with it each version counts until the next one.
    """
    by_seq = Window.partitionBy("employee_id").orderBy("seq")
    version = F.struct("seq", "emp_rank", "passes")
    if replace:
        placed = versions.select("employee_id", version.alias("_found"), F.lag(version).over(by_seq).alias("_else"),
                                 F.coalesce(F.lead("seq").over(by_seq), F.lit(LAST)).alias("_until"))
    else:
        first = versions.withColumn("_place", F.row_number().over(by_seq)).where("_place <= 2")
        placed = first.select("employee_id", version.alias("_found"), F.lead(version).over(by_seq).alias("_else"),
                              F.lit(LAST).alias("_until"), "_place").where("_place = 1").drop("_place")
    return placed.select(F.col("employee_id").alias("supervisor_id"), "_found", "_else",
                         F.col("_found.seq").alias("_from"), "_until")


def _look_up(rows: DataFrame, versions: DataFrame, replace: bool) -> DataFrame:
    """``rows`` with the version of their supervisor that they find (``_found``, ``_else``)."""
    found = _supervisors(versions, replace)
    return rows.join(found, (rows["supervisor_id"] == found["supervisor_id"])
                     & (found["_from"] < rows["seq"]) & (rows["seq"] <= found["_until"]),
                     "left").drop(found["supervisor_id"])


def _follow_links(waiting: DataFrame) -> DataFrame:
    """Settle rows that pass exactly if another one does, by pointer doubling.

    ``waiting``: seq, passes, link. A chain of n links takes log2(n) rounds.
    """
    state = waiting
    while True:
        other = state.select(F.col("seq").alias("link"), F.col("passes").alias("_passes"),
                             F.col("link").alias("_link"))
        moved = F.col("passes").isNull() & (F.col("_passes").isNotNull() | F.col("_link").isNotNull())
        state = _cut(state.join(other, "link", "left").select(
            "seq", F.coalesce("passes", "_passes").alias("passes"),
            F.coalesce("_link", "link").alias("link"), moved.alias("_moved")))
        if not state.where("_moved").limit(1).count():
            return state.select("seq", "passes")


def accept_with_supervisors(candidates: DataFrame, existing: DataFrame | None = None,
                            rank_rules: bool = True, replace: bool = False) -> DataFrame:
    """Judge employee rows under the supervisor rules, in arrival order.

    ``candidates``: seq, employee_id, emp_rank, supervisor_id; rows that passed the
    row-local rules. ``existing``: employee_id, emp_rank of rows accepted before all of
    these, or None. Without ``rank_rules`` only the reference itself is checked, and a row
    may name itself.

    By default rows are inserted: the first row of an employee that passes is stored, and
    later ones are refused. With ``replace`` a row that passes replaces the version before
    it, so a row's supervisor is the version stored when the row arrives. The row's own
    employee can't be that supervisor.

    Returns the candidates with ``_fail`` (NULL, or the supervisor rule failed) and
    ``accepted``; rows that pass the supervisor rules but lose on the key get ``_fail``
    NULL and ``accepted`` false.

    A row is settled at once if its supervisor's version is, or if it comes out the same
    whatever happens to that version. A row that passes exactly if that version does is
    linked to it, and chains of links are followed by pointer doubling. Each further round
    settles rows whose supervisors have several open versions.
    """
    columns = ["seq", "employee_id", "emp_rank", "supervisor_id"]
    itself = F.col("supervisor_id") == F.col("employee_id")
    known = F.when(F.col("supervisor_id").isNull(), True)
    if replace:
        known = known.when(itself, False)
    elif not rank_rules:
        known = known.when(itself, True)
    rows = _cut(candidates.select(*columns, known.alias("passes")))
    stored = None if existing is None else existing.select(
        F.lit(BEFORE_ALL).alias("seq"), "employee_id", "emp_rank",
        F.lit(None).cast("bigint").alias("supervisor_id"), F.lit(True).alias("passes"))

    def versions(found: DataFrame) -> DataFrame:
        return (found if stored is None else found.unionByName(stored)).where("employee_id is not null")

    def fits(rank: Column) -> Column:
        return _rank_fits(rank) if rank_rules else F.lit(True)

    while rows.where("passes is null").limit(1).count():
        open_rows = _look_up(rows.where("passes is null").drop("passes"),
                             versions(rows.where("passes is null or passes")), replace)
        fits_found, other = fits(F.col("_found.emp_rank")), F.col("_else")
        without = (F.when(other.isNull() | (other["seq"] >= F.col("seq")), False)
                   .when(other["passes"], fits(other["emp_rank"])))
        passes = (F.when(F.col("_found").isNull(), False).when(F.col("_found.passes"), fits_found)
                  .when(without == fits_found, fits_found))
        settled = _follow_links(_cut(open_rows.select(
            "seq", passes.alias("passes"),
            F.when(passes.isNull() & fits_found & ~without, F.col("_found.seq")).alias("link"))))
        rows = _cut(rows.join(settled.withColumnRenamed("passes", "_now"), "seq", "left").select(
            *columns, F.coalesce("passes", "_now").alias("passes")))

    found = _look_up(rows, versions(rows.where("passes")), replace)
    rank = F.col("_found.emp_rank")
    fail = first_failure([
        Rule("unknown_supervisor", ~F.col("passes") & (rank.isNull() | (itself if replace else F.lit(False)))),
        Rule("supervisor_rank", ~F.col("passes") & (F.col("emp_rank") == 0), -20057),
        Rule("supervisor_rank", ~F.col("passes") & (F.col("emp_rank") == 1), -20058)])
    judged = found.select(*columns, fail.alias("_fail"), "passes")
    if replace:
        return judged.withColumnRenamed("passes", "accepted")
    firsts = versions(rows.where("passes")).groupBy("employee_id").agg(F.min("seq").alias("seq"))
    return judged.drop("passes").join(firsts.select("seq", F.lit(True).alias("accepted")), "seq", "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False)))


# --- pointer doubling ----------------------------------------------------------------

def _climb(edges: DataFrame, n: int) -> DataFrame:
    """Follow ``nxt`` from every node until a root (``nxt`` NULL).

    ``edges``: id, nxt (NULL for a root; every non-NULL nxt is an id).
    Returns id, to, dist, done. Nodes on or leading into a cycle end with
    ``done`` false after enough rounds that 2^rounds >= n.
    """
    state = _cut(edges.select(
        "id",
        F.coalesce("nxt", "id").alias("to"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("nxt").isNull().alias("done")))
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(F.col("id").alias("to"), F.col("to").alias("_to"),
                           F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        stepped = state.join(hop, "to", "left")
        state = _cut(stepped.select(
            "id",
            F.when(F.col("done"), F.col("to")).otherwise(F.col("_to")).alias("to"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_dist"))
             .alias("dist"),
            (F.col("done") | F.col("_done")).alias("done")))
    return state


def _cycle_labels(edges: DataFrame, cycle_nodes: DataFrame, n: int) -> DataFrame:
    """For nodes on cycles: id, cycle_id (the smallest id on its cycle)."""
    on = edges.join(cycle_nodes, "id", "left_semi")
    state = _cut(on.select("id", F.col("nxt").alias("jump"),
                           F.least("id", "nxt").alias("m")))
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = state.select(F.col("id").alias("jump"), F.col("jump").alias("_jump"),
                           F.col("m").alias("_m"))
        state = _cut(state.join(hop, "jump").select(
            "id", F.col("_jump").alias("jump"), F.least("m", "_m").alias("m")))
    return state.select("id", F.col("m").alias("cycle_id"))


def chain_summary(edges: DataFrame) -> DataFrame:
    """Top of each node's chain, steps taken, and whether a cycle stopped it.

    ``edges``: id, nxt (NULL when the supervisor is NULL or not a node).
    Returns id, top_id, depth, cyclic, cycle_id (NULL off cycles).
    """
    edges = _cut(edges.select("id", "nxt"))
    n = edges.count()
    climbed = _climb(edges, n)
    acyclic = climbed.where(F.col("done")).select(
        "id", F.col("to").alias("top_id"), F.col("dist").alias("depth"),
        F.lit(False).alias("cyclic"), F.lit(None).cast("bigint").alias("cycle_id"),
        F.lit(None).cast("bigint").alias("entry"), F.lit(None).cast("bigint").alias("mu"))
    stuck = climbed.where(~F.col("done"))
    if stuck.limit(1).count() == 0:
        return acyclic.select("id", "top_id", "depth", "cyclic", "cycle_id")
    # After >= n steps every stuck node sits on its cycle: the landing
    # points are exactly the cycle nodes.
    cycle_nodes = _cut(stuck.select(F.col("to").alias("id")).distinct())
    labels = _cycle_labels(edges, cycle_nodes, n)
    lengths = labels.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("lam"))
    # Cut cycles open at their nodes and climb again: tails reach their entry.
    cut_edges = (edges.join(stuck.select("id"), "id", "left_semi")
                 .join(cycle_nodes.select("id", F.lit(True).alias("_on")), "id", "left")
                 .select("id", F.when(F.col("_on").isNull(), F.col("nxt")).alias("nxt")))
    tails = _climb(cut_edges, n).select("id", F.col("to").alias("entry"),
                                        F.col("dist").alias("mu"))
    # The node just before the entry on its cycle is the last one visited.
    pred = (edges.join(cycle_nodes, "id", "left_semi")
            .select(F.col("nxt").alias("entry"), F.col("id").alias("top_id")))
    cyclic = (tails.join(pred, "entry")
                   .join(labels.withColumnRenamed("id", "entry"), "entry")
                   .join(lengths, "cycle_id")
                   .join(labels.select("id", F.col("cycle_id").alias("own_cycle")), "id", "left")
                   .select("id", "top_id", (F.col("mu") + F.col("lam") - 1).alias("depth"),
                           F.lit(True).alias("cyclic"), F.col("own_cycle").alias("cycle_id")))
    return acyclic.select("id", "top_id", "depth", "cyclic", "cycle_id").unionByName(cyclic)


def subtree_sizes(forest: DataFrame) -> DataFrame:
    """Nodes in each node's subtree (itself included) of an acyclic forest.

    ``forest``: id, nxt (parent or NULL). Round k adds the descendants at
    distance [2^k, 2^(k+1)) by summing, per ancestor, the partial counts of
    the nodes exactly 2^k below it: a partially aggregated group-by, so a
    manager with a huge staff is combined map-side.
    """
    state = _cut(forest.select("id", F.col("nxt").alias("up"),
                               F.lit(1).cast("bigint").alias("h")))
    while state.where(F.col("up").isNotNull()).limit(1).count():
        contrib = (state.where(F.col("up").isNotNull())
                   .groupBy(F.col("up").alias("id")).agg(F.sum("h").alias("_add")))
        hop = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        state = _cut(state.join(contrib, "id", "left").join(hop, "up", "left").select(
            "id", F.col("_up").alias("up"),
            (F.col("h") + F.coalesce("_add", F.lit(0))).alias("h")))
    return state.select("id", F.col("h").alias("size"))


def staff_below(edges: DataFrame) -> DataFrame:
    """Distinct nodes whose chain (as in ``chain_summary``) passes each node.

    Off cycles this is the subtree size minus one. A node on a cycle lies
    on the chain of every other node of its component.
    """
    edges = _cut(edges.select("id", "nxt"))
    summary = chain_summary(edges)
    on_cycle = summary.where(F.col("cycle_id").isNotNull()).select("id", "cycle_id")
    forest = (edges.join(on_cycle.select("id", F.lit(True).alias("_on")), "id", "left")
              .select("id", F.when(F.col("_on").isNull(), F.col("nxt")).alias("nxt")))
    sizes = subtree_sizes(forest)
    component = (sizes.join(on_cycle, "id").groupBy("cycle_id")
                 .agg(F.sum("size").alias("_component")))
    return (sizes.join(on_cycle, "id", "left").join(component, "cycle_id", "left")
            .select("id", (F.coalesce("_component", "size") - 1).alias("staff_count")))
