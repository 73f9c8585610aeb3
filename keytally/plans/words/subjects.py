"""Spectral topic modelling: learn the subjects of text lines from per-line word counts.

Words from the same subject co-occur, so their embeddings in the leading eigenvectors of the co-occurrence
matrix share a direction. The matrix is never materialized. Spark multiplies it by a narrow block of vectors
in each of a fixed number of passes, and the eigenvectors are approximated in the resulting Krylov subspace.
Vectors stay distributed in DataFrames with one row per word, so the vocabulary can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.text import tokenize
from keytally.operators.aggregates import top_n_per_group
from keytally.operators.records import evaluate_once
from keytally.scratch import materialize, release

# Rare words co-occur by chance, so each word's degree is regularized by adding this multiple of the mean degree.
_RARE_WORD_DAMPING = 3.0
_OVERSAMPLING_VECTORS = 8
_REFINEMENT_ITERATIONS = 20
_WORDS_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class _ChunkedCorpus:
    """Corpus ``lines`` partitioned into chunks that fit in task memory, with each chunk's distinct ``words``."""

    lines: DataFrame
    words: DataFrame

    def apply(
        self, vectors: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with each chunk's lines, vocabulary, word vectors and sparse line-by-word counts."""

        def process_chunk(lines: pa.Table, word_vectors: pa.Table) -> pa.Table:
            texts = lines["words"].combine_chunks()
            vocab = word_vectors["word"].combine_chunks()
            matrix = np.asarray(pc.list_flatten(word_vectors["vector"])).reshape(
                len(vocab), -1
            )
            offsets = np.asarray(texts.value_parent_indices(), np.int64) * len(vocab)
            flat_idx, counts = np.unique(
                offsets + np.asarray(pc.index_in(texts.flatten(), vocab)),
                return_counts=True,
            )
            return func(
                texts, vocab, matrix, (*np.divmod(flat_idx, len(vocab)), counts)
            )

        joined = self.words.join(vectors, "word").select(
            F.col("chunk").alias("of_chunk"), "word", "vector"
        )
        return (
            self.lines.groupBy("chunk")
            .cogroup(joined.groupBy("of_chunk"))
            .applyInArrow(process_chunk, schema)
        )


def assign_subjects(
    lines: DataFrame, num_subjects: int = 8, num_passes: int = 8, seed: int = 0
) -> DataFrame:
    """Return each line's ``words`` and highest-scoring ``subject_no`` (1-based), dropping lines with no words.

    The model is fitted on all lines and the full vocabulary. The subject is null if a line scores zero for
    every subject, for example when its words never co-occur with another word.
    """
    tokens = tokenize("msg_value", drop_empty=True)
    docs = (
        evaluate_once(lines, "words", tokens)
        .select("words")
        .filter("array_size(words) > 0")
    )
    docs = materialize(docs.withColumn("line_id", F.monotonically_increasing_id()))
    total = docs.agg(F.sum(F.array_size("words"))).first()[0]
    if not total:
        return docs.select("words", F.lit(None).cast("int").alias("subject_no"))
    chunked = docs.select(
        F.pmod(F.xxhash64("line_id"), F.lit(total // _WORDS_PER_CHUNK + 1)).alias(
            "chunk"
        ),
        "words",
    )
    corpus = _ChunkedCorpus(
        chunked,
        materialize(
            chunked.select("chunk", F.explode("words").alias("word")).distinct()
        ),
    )

    def predict_subjects(
        texts: pa.Array, vocab: pa.Array, weights: np.ndarray, sparse_counts: tuple
    ) -> pa.Table:
        line_idx, word_idx, counts = sparse_counts
        scores = np.array(
            [
                np.bincount(line_idx, weight[word_idx] * counts, len(texts))
                for weight in weights.T**2
            ]
        )
        subject_no = pa.array(
            scores.argmax(axis=0) + 1, pa.int32(), mask=~scores.any(axis=0)
        )
        return pa.table(
            {"words": texts.cast(pa.list_(pa.string())), "subject_no": subject_no}
        )

    embeddings = _compute_word_embeddings(
        corpus, max(1, num_subjects - 1), num_passes, seed
    )
    return corpus.apply(
        _cluster_by_direction(embeddings, num_subjects),
        predict_subjects,
        "words array<string>, subject_no int",
    )


def top_words_by_subject(assignments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most distinctive words among the lines assigned to each subject.

    A word's ``lift`` is its share within the subject divided by its overall share. Words are ranked by
    signed Poisson deviance, so words that are equally common in all subjects do not rank highly.
    """
    occurrences = assignments.filter("subject_no IS NOT NULL").select(
        "subject_no", F.explode("words").alias("word")
    )
    counts = materialize(
        occurrences.groupBy("subject_no", "word").agg(F.count("*").alias("occurrences"))
    )

    # One row per subject, so this is small enough to broadcast.
    subject_totals = F.broadcast(
        counts.groupBy("subject_no").agg(F.sum("occurrences").alias("subject_words"))
    )
    overall_share = (
        F.sum("occurrences").over(Window.partitionBy("word"))
        / counts.agg(F.sum("occurrences")).scalar()
    )
    with_lift = counts.join(subject_totals, "subject_no").withColumn(
        "lift", F.col("occurrences") / F.col("subject_words") / overall_share
    )
    order_by = [
        F.expr("sign(lift - 1) * occurrences * (ln(lift) - 1 + 1 / lift)").desc(),
        "word",
    ]
    return top_n_per_group(with_lift, ["subject_no"], order_by, top_n).select(
        "subject_no", "rank_no", "word", "occurrences", "lift"
    )


def _compute_word_embeddings(
    corpus: _ChunkedCorpus, num_dims: int, num_passes: int, seed: int
) -> DataFrame:
    """Compute word embeddings from the leading eigenvectors, using the block Krylov method.

    During iteration, a word's ``vector`` holds its scaled degree (total co-occurrence weight) and its rows of
    the basis and the latest product. The driver collects only the Gram matrix and derives coefficients from it.
    """
    ones = corpus.words.select("word", F.array(F.lit(1.0)).alias("vector")).distinct()
    degrees = materialize(_multiply_co_occurrence_matrix(corpus, ones, 1))
    degree = F.col("product")[0]
    mean_degree, total_degree = degrees.agg(F.avg(degree), F.sum(degree)).first()
    if not total_degree:
        return degrees.withColumnRenamed("product", "vector")
    scale = 1 / F.sqrt(degree + _RARE_WORD_DAMPING * mean_degree)
    random_cols = [
        F.xxhash64("word", F.lit(seed), F.lit(i)) / 2.0**63
        for i in range(num_dims + _OVERSAMPLING_VECTORS)
    ]
    initial_vector = F.array(
        scale * degree, *[F.sign(degree) * col for col in random_cols]
    )
    vectors = degrees.select(
        "word", scale.alias("scale"), initial_vector.alias("vector")
    )

    def project(coefficients: np.ndarray) -> Column:
        return _map_vectors(lambda rows: rows @ coefficients)

    def rescale(vector: Column | str) -> Column:
        return F.transform(vector, lambda value: value * F.col("scale"))

    gram = _reduce_vectors(vectors, lambda rows: rows.T @ rows)
    degree_selector, basis, block = np.hsplit(np.eye(len(gram)), [1, 1])
    projected_blocks = []
    for _ in range(num_passes):
        residual = block - basis @ np.linalg.solve(
            basis.T @ gram @ basis, basis.T @ gram @ block
        )
        squared_norms, directions = np.linalg.eigh(residual.T @ gram @ residual)
        is_independent = (
            squared_norms > 1e-10 * gram.diagonal()[-block.shape[1] :].sum()
        )
        if not is_independent.any():
            break
        new_basis = (
            residual
            @ directions[:, is_independent]
            / np.sqrt(squared_norms[is_independent])
        )
        deflation_coeffs = degree_selector.T @ gram @ new_basis / total_degree
        retained = np.hstack([degree_selector, basis, new_basis])
        product = _multiply_co_occurrence_matrix(
            corpus,
            vectors.select("word", rescale(project(new_basis)).alias("vector")),
            new_basis.shape[1],
        )
        extended = vectors.join(product, "word").withColumn(
            "vector", F.concat(project(retained), rescale("product"))
        )
        previous_vectors = vectors
        vectors = materialize(extended.drop("product"))
        release(previous_vectors)

        gram = _reduce_vectors(vectors, lambda rows: rows.T @ rows)
        degree_selector, basis, block = np.hsplit(
            np.eye(len(gram)), [1, retained.shape[1]]
        )
        block = block - degree_selector @ deflation_coeffs
        projected_blocks.append(basis.T @ gram @ block)

    upper = np.hstack(
        [
            np.pad(part, [(0, basis.shape[1] - len(part)), (0, 0)])
            for part in projected_blocks
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(upper, UPLO="U")
    embedding = project(
        basis @ eigenvectors[:, -num_dims:] * np.sqrt(eigenvalues[-num_dims:].clip(0))
    )
    embeddings = materialize(vectors.select("word", embedding.alias("vector")))
    release(degrees, vectors)
    return embeddings


def _multiply_co_occurrence_matrix(
    corpus: _ChunkedCorpus, vectors: DataFrame, num_cols: int
) -> DataFrame:
    """Multiply the co-occurrence matrix by ``vectors`` in time linear in corpus size, regardless of line length.

    The matrix entry for two distinct words is the sum, over all lines, of the product of their counts
    divided by the line length.
    """

    def multiply(
        texts: pa.Array, vocab: pa.Array, block: np.ndarray, sparse_counts: tuple
    ) -> pa.Table:
        line_idx, word_idx, counts = sparse_counts
        tf = counts / np.bincount(line_idx, counts)[line_idx]
        columns = []
        for vector in block.T:
            contrib = counts * vector[word_idx]
            columns.append(
                np.bincount(
                    word_idx,
                    tf * (np.bincount(line_idx, contrib)[line_idx] - contrib),
                    len(block),
                )
            )
        return pa.table([vocab, *columns], ["word", *names])

    names = [f"column_{i}" for i in range(num_cols)]
    schema = ", ".join(["word string", *[f"{name} double" for name in names]])
    return (
        corpus.apply(vectors, multiply, schema)
        .groupBy("word")
        .agg(F.array(*map(F.sum, names)).alias("product"))
    )


def _cluster_by_direction(embeddings: DataFrame, num_clusters: int) -> DataFrame:
    """Return each word's projection onto its own cluster's direction, with 0 for the other clusters.

    Each centroid is initialized to the embedding with the largest residual, then refined by weighted averaging.
    """

    def project(centroids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        projections = rows @ centroids.T / (np.linalg.norm(centroids, axis=1) + 1e-12)
        return projections.clip(0) * (
            np.arange(num_clusters) == projections.argmax(axis=1)[:, None]
        )

    def find_farthest(centroids: np.ndarray, *batches: np.ndarray) -> np.ndarray:
        rows = np.vstack(batches)
        return rows[
            [
                (
                    (rows**2).sum(axis=1) - (project(centroids, rows) ** 2).sum(axis=1)
                ).argmax()
            ]
        ]

    def compute_weighted_sums(centroids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return project(centroids, rows).T @ rows

    centroids = np.zeros((num_clusters, len(embeddings.first()["vector"])))
    for i in range(num_clusters):
        (centroids[i],) = _reduce_vectors(
            embeddings,
            partial(find_farthest, centroids),
            partial(find_farthest, centroids),
        )
    for _ in range(_REFINEMENT_ITERATIONS):
        centroids = _reduce_vectors(
            embeddings, partial(compute_weighted_sums, centroids)
        )
    return embeddings.withColumn("vector", _map_vectors(partial(project, centroids)))


def _map_vectors(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Transform the ``vector`` column with ``func``, which takes and returns a matrix with one row per word."""

    def map_batch(vectors: pa.Array) -> pa.Array:
        rows = func(np.asarray(vectors.flatten()).reshape(len(vectors), -1))
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
        )

    return F.arrow_udf(map_batch, "array<double>")("vector")


def _reduce_vectors(
    df: DataFrame, summarize: Callable, combine: Callable = np.add
) -> np.ndarray:
    """Summarize each batch of the ``vector`` column as a small matrix and reduce the results with ``combine``."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            summarize(np.asarray(batch[0].flatten()).reshape(len(batch), -1))
            for batch in batches
            if len(batch)
        )
        if (first := next(parts, None)) is not None:
            yield pa.record_batch(
                [pa.array([reduce(combine, parts, first).tolist()])], ["summary"]
            )

    summaries = (
        df.select("vector")
        .mapInArrow(reduce_partition, "summary array<array<double>>")
        .collect()
    )
    return reduce(combine, (np.array(summary) for (summary,) in summaries))
