"""Hard negatives for contrastive training: close rows of another label, just below a positive.

Anchors are gathered into clusters of similar direction.  For the rows of a block,
each cluster sorts one shared list by an upper bound of any member's score: the row's
length times the cosine of its angle to the cluster's centre, less the angle of the
cluster's widest member.  Every member walks that list and stops where the bound shows
that no later row can enter its result.  A first walk finds the positives, a second
one the negatives under each positive's limit.

Anchors and rows meet in a grid of bounded blocks.  Each cell keeps a few rows per
anchor, and these are ranked once more over all cells, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.sources.sinks import materialize_stage
from carepath.sources.tables import table_scan

N_POSITIVES, N_NEGATIVES = 5, 3
#: A negative scores between these percentages of its positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
SCALE = 256
N_CLUSTERS = 64
#: The clusters are fitted on about this many anchors; more would not change them much.
SAMPLE_ANCHORS = 8_192
#: Most anchors and most rows in one cell of the grid.
BLOCK = 65_536
#: Rows of a shared list that are scored at a time, and anchors that score them.
STEP, MEMBERS = 2_048, 512

NO_SCORE = -np.inf
_FOUND = "anchor_id long, place int, id long, score long"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``id, label, vector``: whole-numbered vectors of the rows that take part, one for each id.

    Rows without a label, an id or a vector, or with a component that is null or
    not finite, take no part.  Of different rows with one id, the least counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .groupBy(F.col("vec_id").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))


def matrix(lists: pa.ChunkedArray, width: int = 0, fill: float = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, with ``fill`` behind the shorter ones."""
    values = pa.concat_arrays([chunk.flatten() for chunk in lists.chunks]) if lists.num_chunks else pa.array([], pa.int64())
    sizes = pc.list_value_length(lists).to_numpy()
    out = np.full((len(sizes), max(width, sizes.max(initial=0))), fill, float)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values.to_numpy()
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length 1, and their lengths."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_centres(vectors: np.ndarray, n_clusters: int = N_CLUSTERS, rounds: int = 10) -> np.ndarray:
    """Centres of spherical k-means, started from evenly spaced vectors."""
    points, _ = directions(vectors)
    centres = points[np.linspace(0, len(points) - 1, min(n_clusters, len(points))).astype(int)] if len(points) else points
    for _ in range(rounds if len(points) else 0):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where((sums != 0).any(1)[:, None], directions(sums)[0], centres)
    return centres


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact up to 53 bits; short numbers take the faster way."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(anchors.shape[1], 1)
    kind = np.float32 if most < 2**24 else np.float64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(float)


def keep_best(scores: np.ndarray, ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
    """Put the columns of ``scores`` (ids ascending) that are among each row's best into ``best``; ``scores`` is used up."""
    k, at = best.shape[1], np.arange(len(scores))
    new, new_ids = np.full(best.shape, NO_SCORE), np.zeros_like(best_ids)
    for j in range(min(k, scores.shape[1])):
        top = scores.argmax(1)
        new[:, j], new_ids[:, j] = scores[at, top], ids[top]
        scores[at, top] = NO_SCORE
    both, both_ids = np.hstack([best, new]), np.hstack([best_ids, new_ids])
    order = np.lexsort((both_ids, -both), axis=1)[:, :k]
    best[:], best_ids[:] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)


def walk_lists(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], centres: np.ndarray, same_label: bool,
               ceilings: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows for each anchor and each of its ceilings, as scores and ids.

    Only rows of the same (or of another) label count, between an anchor's floor
    and ceiling.  A member leaves its cluster's list when the bound falls below
    its floor or below the last of its results under every ceiling.
    """
    best = np.full((*ceilings.shape, k), NO_SCORE)
    best_ids = np.zeros(best.shape, np.int64)
    a_dirs, a_lengths = directions(anchors["vector"])
    r_dirs, r_lengths = directions(rows["vector"])
    for cluster in np.unique(anchors["cluster"]):
        members = np.flatnonzero(anchors["cluster"] == cluster)
        widest = np.arccos(np.clip(a_dirs[members] @ centres[cluster], -1, 1)).max()
        angle = np.arccos(np.clip(r_dirs @ centres[cluster], -1, 1))
        # Rounding must never end a walk early.
        bound = r_lengths * np.cos(np.maximum(angle - widest - 1e-6, 0)) + 1e-6 * r_lengths
        shared = np.argsort(-bound)
        for start in range(0, len(members), MEMBERS):
            walking = members[start:start + MEMBERS]
            for step in range(0, len(shared), STEP):
                reach = bound[shared[step]] * a_lengths[walking]
                walking = walking[reach >= np.maximum(floors[walking], best[walking, :, -1].min(1))]
                if len(walking) == 0:
                    break
                part = np.sort(shared[step:step + STEP])
                scores = exact_scores(anchors["vector"][walking], rows["vector"][part])
                usable = (anchors["label"][walking][:, None] == rows["label"][part]) == same_label
                usable &= (anchors["id"][walking][:, None] != rows["id"][part]) & (scores >= floors[walking][:, None])
                for j in range(ceilings.shape[1]):
                    own, own_ids = best[walking, j], best_ids[walking, j]
                    keep_best(np.where(usable & (scores <= ceilings[walking, j][:, None]), scores, NO_SCORE), rows["id"][part], own, own_ids)
                    best[walking, j], best_ids[walking, j] = own, own_ids
    return best, best_ids


def search_cell(anchors: pa.Table, rows: pa.Table, centres: np.ndarray, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of a cell for each anchor and each of its limits: ``anchor_id, place, id, score``.

    ``place`` counts the limits from 0.  Anchors come with ``ceilings`` and ``floors``, lists of the same length.
    """
    width = centres.shape[1]
    left, right = ({"id": t["id"].to_numpy(), "label": t["label"].to_numpy(), "vector": matrix(t["vector"], width)} for t in (anchors, rows))
    if len(anchors) == 0 or len(rows) == 0:
        at = score = ids = np.zeros(0, int)
        return pa.table({"anchor_id": ids, "place": pa.array(at, pa.int32()), "id": ids, "score": score})
    left["cluster"] = (left["vector"] @ centres.T).argmax(1)
    ceilings, floors = matrix(anchors["ceilings"], fill=NO_SCORE), matrix(anchors["floors"], fill=np.inf)
    best, ids = walk_lists(left, right, centres, same_label, ceilings, floors.min(1), k)
    at, place, nth = np.nonzero((best > NO_SCORE) & (best >= floors[:, :, None]))
    return pa.table({"anchor_id": left["id"][at], "place": pa.array(place, pa.int32()), "id": ids[at, place, nth],
                     "score": best[at, place, nth].astype(np.int64)})


def best_rows(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], centres: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``search_cell`` over all rows: ``anchor_id, place, rank, id, score``, rank from 1."""
    grid = ["anchor_block", "row_block"]
    here, other = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in blocks)
    every_anchor_block, every_row_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks)
    left = anchors.select("*", here.alias("anchor_block"), every_row_block.alias("row_block"))
    right = rows.select("*", other.alias("row_block"), every_anchor_block.alias("anchor_block"))
    found = left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(
        lambda a, r: search_cell(a, r, centres, same_label, k), _FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    ``id``.  A score is the inner product of two vectors in steps of 1/256; ties go to the
    smaller id.  An anchor's positives are its best other rows with its label.
    Its negatives for a positive are the best rows of other labels that score
    between ``least_percent`` and ``most_percent`` of it.  See ``usable_vectors``
    for odd rows.  An anchor without positives or negatives gives no row, and an
    empty table none at all.
    """
    spark = rows.sparkSession
    vectors = materialize_stage(usable_vectors(rows), "vectors")
    anchors = vectors.filter(is_anchor)
    size = vectors.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    sampled = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(max(size.anchors, 1))) < SAMPLE_ANCHORS
    sample = anchors.filter(sampled).orderBy("id").select("vector").toArrow()
    centres = cluster_centres(matrix(sample["vector"], size.width or 0))
    # At least as many cells as shuffle partitions, so that small tables are searched in parallel too.
    blocks = -(-size.anchors // BLOCK) or 1, max(-(-size.rows // BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")))

    no_limit = F.array(F.lit(float("inf"))).alias("ceilings"), F.array(F.lit(float("-inf"))).alias("floors")
    positives = best_rows(anchors.select("*", *no_limit), vectors, blocks, centres, True, n_positives)
    positives = materialize_stage(positives.select("anchor_id", F.col("rank").alias("nth"), F.col("id").alias("positive_id"),
                                                   F.col("score").alias("positive_score")), "positives")
    scores = positives.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "positive_score"))),
                                                            lambda p: p["positive_score"]).alias("scores"))
    limits = [F.transform("scores", lambda s: F.floor(s * most_percent / 100).cast("double")).alias("ceilings"),
              F.transform("scores", lambda s: F.ceil(s * least_percent / 100).cast("double")).alias("floors")]
    limited = anchors.join(scores, anchors["id"] == scores["anchor_id"]).select("id", "label", "vector", *limits)
    negatives = best_rows(materialize_stage(limited, "limited-anchors"), vectors, blocks, centres, False, n_negatives).withColumn("nth", F.col("place") + 1)
    return negatives.join(positives, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives for every fiftieth vector.  Every seventh row gets the next label, as a share of mislabelled rows."""
    rows = table_scan(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("id") % 50 == 0)
