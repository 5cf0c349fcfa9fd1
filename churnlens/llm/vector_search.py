"""Exact search for the highest inner products, with MaxScore pruning.

A component of a vector is a term, and a block of vectors bounds what each term can add to a query's
score. The terms whose bounds together cannot lift a vector over the current threshold are not
essential. The essential terms are summed for the whole block; the others only for vectors that are
still competitive. A task carries each query's best from block to block, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.corpus import stored, table

TOP = 20
SCALE = 64
#: Vectors that are scored together, and vectors of one task.
BLOCK_ROWS, TASK_ROWS = 8192, 1 << 18
#: Components of the queries that are broadcast at once; the vectors are read for each such part.
QUERY_COMPONENTS = 1 << 23
#: Vectors of a block that are scored in full to find a first threshold.
FIRST_ROWS = 512
#: Sums of products up to this size are exact in doubles.
_EXACT = float(1 << 53)
_LARGEST = (1 << 63) - 1


def _scaled(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; a shorter vector goes on with zeros."""
    out = np.zeros((len(vectors), width))
    for row, values in zip(out, vectors):
        row[:len(values)] = values
    return np.floor(SCALE * out)


def _exact_scores(query: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Inner products of components of any size, in integers of any length."""
    columns = [[int(x) for x in column] for column in terms.T]
    numbers = [int(x) for x in query]
    scores = [sum(a * b for a, b in zip(numbers, column)) for column in columns]
    return np.array([max(-_LARGEST, min(_LARGEST, s)) for s in scores], np.int64)


def best_of_block(query: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
                  least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Columns of `terms` (component x vector) that may be among the k best with a score of `least` or more,
    and their scores. `low` and `high` are the smallest and largest values of each component."""
    n = terms.shape[1]
    if np.maximum(np.abs(query * low), np.abs(query * high)).sum() >= _EXACT:
        return np.arange(n), _exact_scores(query, terms)
    scores = query @ terms[:, :FIRST_ROWS]
    if n <= FIRST_ROWS:
        return np.arange(n), scores.astype(np.int64)
    threshold = max(least, np.partition(scores, -k)[-k]) if k <= FIRST_ROWS else least
    most, smallest = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(most - smallest)
    optional = np.cumsum((most - smallest)[order]) < threshold - smallest.sum()
    optional, essential = order[optional], order[~optional]
    partial = query[essential] @ terms[essential, FIRST_ROWS:]
    competitive = np.flatnonzero(partial + most[optional].sum() >= threshold)
    rest = partial[competitive] + query[optional] @ terms[np.ix_(optional, competitive + FIRST_ROWS)]
    return (np.concatenate((np.arange(FIRST_ROWS), competitive + FIRST_ROWS)),
            np.concatenate((scores, rest)).astype(np.int64))


def _best_of_task(shared: Broadcast[np.ndarray], k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch[start:start + BLOCK_ROWS]
                new_ids = rows["vec_id"].to_numpy(np.int64)
                terms = np.ascontiguousarray(_scaled(rows["embedding"], queries.shape[1]).T)
                low, high = terms.min(axis=1), terms.max(axis=1)
                for i, query in enumerate(queries):
                    ids, scores = best[i]
                    at, found = best_of_block(query, terms, low, high, k, scores[-1] if len(scores) == k else -np.inf)
                    if len(scores) == k:
                        at, found = at[found >= scores[-1]], found[found >= scores[-1]]
                    elif len(found) > k:
                        enough = found >= np.partition(found, -k)[-k]
                        at, found = at[enough], found[enough]
                    ids, scores = np.append(ids, new_ids[at]), np.append(scores, found)
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"query": i, "vec_id": ids, "score": scores})
    return search


def _highest(index: DataFrame, ids: np.ndarray, queries: np.ndarray) -> DataFrame:
    """(query_id, rank, vec_id, score) for some queries."""
    spark = index.sparkSession
    found = index.mapInPandas(_best_of_task(spark.sparkContext.broadcast(queries), TOP + 1), "query long, vec_id long, score long")
    query = Window.partitionBy("query")
    place = F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("place", place).filter(F.col("place") <= TOP + 1)
    # The query's own vector can be among the best, and leaves its place to the next.
    own = [min(_LARGEST, sum(int(x) ** 2 for x in q)) for q in queries]
    names = spark.createDataFrame(pd.DataFrame({"query": np.arange(len(ids)), "query_id": ids, "own_score": own}),
                                  "query long, query_id long, own_score long")
    is_own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
    ranked = ranked.join(F.broadcast(names), "query").withColumn(
        "own", F.coalesce(F.min(F.when(is_own, F.col("place"))).over(query), F.lit(TOP + 2))).filter("place != own")
    ranked = ranked.withColumn("rank", F.col("place") - (F.col("place") > F.col("own")).cast("int"))
    return ranked.filter(F.col("rank") <= TOP).select("query_id", "rank", "vec_id", "score")


def highest_inner_products(vectors: DataFrame, is_query: str) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id`, `score`: the best of all other rows for each row of `vectors`
    (`vec_id`, `embedding`) that fulfils the SQL condition `is_query`. Ties go to the smaller vec_id.

    Scores are inner products of components times SCALE, rounded down, and exact for components of any size; a
    score that 64 bits cannot hold counts as the largest number they can. Rows with a null vec_id, a null
    vector, or a null or non-finite component take no part; a shorter vector goes on with zeros. Each
    repeated row is a candidate, and a query, of its own. Other columns are ignored. The vectors stay where
    they are; queries are broadcast in parts of bounded size.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    size = vectors.agg(F.count("*").alias("rows"), F.count(F.when(F.expr(is_query), 1)).alias("queries"),
                       F.max(F.size("embedding")).alias("width")).first()
    width = max(1, size["width"] or 0)
    parts = size["queries"] * width // QUERY_COMPONENTS + 1
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, size["rows"] // TASK_ROWS + 1)
    index = stored(vectors.select("vec_id", "embedding").repartition(tasks), "vectors")
    queries = stored(vectors.filter(is_query).select(
        "vec_id", "embedding", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).alias("part")), "queries")
    results = []
    for part in range(parts):
        rows = queries.filter(F.col("part") == part).toPandas()
        results.append(_highest(index, rows["vec_id"].to_numpy(np.int64), _scaled(rows["embedding"], width)))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def embeddings_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors for every twentieth vector of `embeddings`."""
    return highest_inner_products(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
