"""Practice list sizes by age band, fit to publish.

Counts from 1 to 4 are hidden.  Readers also know the total of every practice and
of every age band, so a hidden count that is alone in its row or column could be
worked out, and others by combining rows and columns.  Seen as links between
practices and age bands, hidden counts are safe exactly if none of them is a
bridge, that is, if each lies on a ring of hidden counts that can all be moved up
and down together.

Every practice with one hidden count gets a second one by itself.  For the rest
it only matters which bands a practice hides, and two practices that hide the
same bands protect each other.  So a few practices for each set of hidden bands,
2048 sets at most, stand for all, and the further counts to hide are chosen among
them on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.functions.ages import DECADE_BANDS, age_strict, band_of
from listpanel.plans.panel import ENTITY
from listpanel.session import pin
from listpanel.sources.tables import read_table

GROUPS = [name for name, _, _ in DECADE_BANDS] + ["Age_unknown"]
SMALL = 4
#: Practices that stand for all those with the same hidden bands; two already protect each other.
EXAMPLES = 3

Cell = tuple[str, int]


def bridges(cells: Iterable[Cell]) -> list[Cell]:
    """Cells (practice, band) that lie on no ring of cells."""
    links: dict = {}
    for code, band in cells:
        links.setdefault(("row", code), []).append(("column", band))
        links.setdefault(("column", band), []).append(("row", code))
    found, depth, low = [], {}, {}
    for root in links:
        if root in depth:
            continue
        depth[root] = low[root] = 0
        path = [(root, None, iter(links[root]))]
        while path:
            node, parent, ahead = path[-1]
            other = next(ahead, None)
            if other is None:
                path.pop()
                if parent is not None:
                    low[parent] = min(low[parent], low[node])
                    if low[node] > depth[parent]:
                        found.append((node[1], parent[1]) if node[0] == "row" else (parent[1], node[1]))
            elif other not in depth:
                depth[other] = low[other] = depth[node] + 1
                path.append((other, node, iter(links[other])))
            elif other != parent:
                low[node] = min(low[node], depth[other])
    return found


def _reached(cells: set[Cell], start: tuple) -> set[tuple]:
    """Practices and bands linked with ``start``."""
    links: dict = {}
    for code, band in cells:
        links.setdefault(("row", code), []).append(("column", band))
        links.setdefault(("column", band), []).append(("row", code))
    seen, todo = {start}, [start]
    while todo:
        for other in links.get(todo.pop(), ()):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return seen


def protected(small: set[Cell], hidden: set[Cell], counts: dict[str, list[int]]) -> set[Cell]:
    """``hidden`` with further cells until none can be worked out, and without those that aren't needed.

    ``counts`` holds every practice that may be used; the least positive counts
    are hidden first.
    """
    hidden = set(hidden)

    def loss(cells: tuple[Cell, ...]) -> tuple:
        return len(cells), sum(counts[c][b] == 0 for c, b in cells), sum(counts[c][b] for c, b in cells), cells

    while found := bridges(hidden):
        code, band = min(found)
        near = _reached(hidden - {(code, band)}, ("row", code))
        far = _reached(hidden - {(code, band)}, ("column", band))
        here, there = ([b for kind, b in side if kind == "column"] for side in (near, far))
        # One more cell joins a practice on either side with a band on the other; a practice outside needs two.
        choices = [((c, b),) for c in counts for b in range(len(GROUPS)) if (("row", c) in near and b in there) or (("row", c) in far and b in here)]
        choices = [c for c in choices if c[0] not in hidden] or [((c, a), (c, b)) for c in counts if ("row", c) not in near | far for a in here for b in there]
        hidden.update(min(choices, key=loss))
    spare = True
    while spare:
        spare = [c for c in sorted(hidden - small, key=lambda c: (-counts[c[0]][c[1]], c)) if not bridges(hidden - {c})][:1]
        hidden -= set(spare)
    return hidden


def _bits(flags: Column) -> Column:
    """An array of booleans as a number."""
    return F.aggregate(flags, F.lit(0), lambda total, flag: total * 2 + flag.cast("int"))


def _cells(code: str, mask: int) -> set[Cell]:
    return {(code, b) for b in range(len(GROUPS)) if mask >> (len(GROUPS) - 1 - b) & 1}


def publishable(patients: DataFrame, at: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """One row per practice and age band at ``at``: ``patients`` (null if hidden) and ``small``.

    A single practice can't be protected, as the totals of the bands are its counts, so all of them are hidden.
    """
    band = F.coalesce(band_of(age_strict(F.col("Age")), DECADE_BANDS), F.lit(GROUPS[-1]))
    sizes = [F.coalesce(F.sum(F.when(F.col("band") == g, F.col("Size"))), F.lit(0).cast("long")) for g in GROUPS]
    rows = patients.where(F.col("Effective_Snapshot_Date") == F.lit(at)).select(ENTITY, band.alias("band"), "Size")
    tables = rows.groupBy(ENTITY).agg(F.array(*sizes).alias("counts"))
    small = F.transform("counts", lambda n: n.between(1, SMALL))
    # The partner of a lone hidden count is the practice's least positive one that is shown.
    shown = F.filter(F.transform("counts", lambda n, i: F.struct((n == 0).alias("empty"), n.alias("n"), i.alias("i"))), lambda c: ~c["n"].between(1, SMALL))
    alone = F.size(F.filter(small, lambda s: s)) == 1
    both = F.transform(small, lambda s, i: s | (i == F.array_min(shown)["i"]))
    masked = pin(tables.select(ENTITY, "counts", _bits(small).alias("small"), F.when(alone, _bits(both)).otherwise(_bits(small)).alias("hidden")))
    order = F.row_number().over(Window.partitionBy("hidden").orderBy(ENTITY))
    examples = masked.withColumn("_n", order).where(F.col("_n") <= EXAMPLES).drop("_n").collect()
    if len(examples) == 1:
        chosen = {examples[0][ENTITY]: 2 ** len(GROUPS) - 1}
    else:
        before = {r[ENTITY]: r.hidden for r in examples}
        kept = protected(set().union(*(_cells(r[ENTITY], r.small) for r in examples)), set().union(*(_cells(*i) for i in before.items())), {r[ENTITY]: r.counts for r in examples})
        after = dict.fromkeys(before, 0)
        for code, b in kept:
            after[code] += 1 << (len(GROUPS) - 1 - b)
        chosen = {code: mask for code, mask in after.items() if mask != before[code]}
    changes = patients.sparkSession.createDataFrame(list(chosen.items()), "_code string, _hidden int")
    final = masked.join(F.broadcast(changes), F.col(ENTITY) == F.col("_code"), "left").withColumn("hidden", F.coalesce("_hidden", "hidden"))
    cells = final.select(ENTITY, "hidden", F.posexplode("counts").alias("band", "n"))
    hides = F.expr(f"shiftright(hidden, {len(GROUPS) - 1} - band) & 1") == 1
    return cells.select(ENTITY, F.get(F.array(*map(F.lit, GROUPS)), "band").alias("Age_Group"), F.when(~hides, F.col("n")).alias("patients"), F.col("n").between(1, SMALL).alias("small"))


def safe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publishable(read_table(spark, tables_dir, "patient_list"))
