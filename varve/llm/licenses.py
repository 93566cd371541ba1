"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Text is matched against licence templates by the cosine similarity of sparse TF-IDF vectors, using corpus-wide document
frequencies. A notice is a small part of a file and may appear at either end, so the full text is searched at three
levels: sentences, runs of sentences that mostly use the template vocabulary (headers), and whole texts (licence files).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import Batches, prepare_arrow_input, split_batches
from varve.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN_LICENSE
from varve.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, count_pairs
from varve.operators.joins import lookup_join
from varve.storage import materialize

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)?)?(\.(txt|md|rst))?$"
)

# Out-of-vocabulary words only affect a vector's norm, so their document frequencies share this many hash buckets.
OOV_HASH_BUCKETS = 1 << 18


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Resolve the licence for each row of ``files`` (``doc_id``, ``path``, ``text``), preserving duplicates.

    ``templates`` holds (licence name, text) pairs. Returns ``doc_id``, ``path``, ``license``, ``cosine``,
    ``evidence_path`` (the file that declares the licence) and ``inherited``. The licence is null if none is found.

    A file's own notice takes precedence. Otherwise it inherits from the best-matching licence file (LICENSE, COPYING,
    etc.) in the nearest enclosing directory that has one. Ties go to the licence name that sorts last. An unrecognised
    licence file resolves to ``NOASSERTION`` and overrides those in parent directories.

    Files with null or empty text can only inherit a licence, and files with a null path cannot inherit one. Other
    columns are ignored, and empty input produces empty output.
    """
    detected = materialize(
        detect_declared_licenses(files, templates, min_cosine), "licenses"
    )
    return inherit_licenses(detected)


def detect_declared_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Return each file's ``doc_id`` and ``path`` with the ``license`` and ``cosine`` of its best-matching template.

    ``license`` and ``cosine`` are null if no match reaches ``min_cosine``. Ties go to the earlier template. An "All
    rights reserved" notice is used only if no other licence matches.
    """
    vocabulary = _Vocabulary(templates)
    texts = prepare_arrow_input(files, "bigint(doc_id) AS doc_id", "path")
    matcher = _TemplateMatcher(
        vocabulary,
        _compute_idf(texts.select("text"), vocabulary),
        templates,
        min_cosine,
    )

    def match_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            names, cosines = matcher.best_matches(batch["text"].to_pylist())
            match_columns = {
                "license": pa.array(names, pa.string()),
                "cosine": pa.array(cosines, mask=cosines == 0),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "path": batch["path"], **match_columns}
            )

    return texts.mapInArrow(
        match_partition, "doc_id bigint, path string, license string, cosine double"
    )


def inherit_licenses(detected: DataFrame) -> DataFrame:
    """Fill null licences in the output of :func:`detect_declared_licenses` from the nearest licence file.

    The nearest licence file is found by joining each directory to its ancestors.
    """
    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN)
    files = detected.withColumns(
        {
            "directory": F.expr(
                "array_join(array_remove(split(regexp_extract(path, '(?s)^(.*)/'), '/'), ''), '/')"
            ),
            "license": F.coalesce("license", F.when(is_license_file, UNKNOWN_LICENSE)),
        }
    )
    declared = files.filter(is_license_file).groupBy("directory")
    declared = declared.agg(F.expr("max(struct(cosine, license, path)) AS declared"))

    # Expand ancestors per directory rather than per file, so the row count is independent of directory size.
    directories = files.select("directory").distinct()
    depths_sql = "sequence(0, size(array_remove(split(directory, '/'), '')))"
    ancestors_sql = (
        f"transform({depths_sql}, depth -> substring_index(directory, '/', depth))"
    )
    ancestors = directories.selectExpr(
        "directory", f"posexplode({ancestors_sql}) AS (depth, ancestor)"
    )
    nearest = lookup_join(
        ancestors, declared, "ancestor", "directory", "inner"
    ).groupBy("directory")
    nearest = nearest.agg(F.expr("max_by(declared, depth) AS nearest"))

    evidence = F.expr("IF(license IS NULL, nearest, struct(cosine, license, path))")
    resolved = lookup_join(files, nearest, "directory").withColumn("evidence", evidence)
    inherited_sql = "license IS NULL AND nearest IS NOT NULL AS inherited"
    return resolved.selectExpr(
        "doc_id",
        "path",
        "evidence.license",
        "evidence.cosine",
        "evidence.path AS evidence_path",
        inherited_sql,
    )


class _Vocabulary:
    """Maps words to term ids. Template words get the lowest ids, followed by the out-of-vocabulary hash buckets."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._hashes = np.unique(
            TokenizedTexts(
                [text.encode() for _, text in templates], NOT_ALPHANUMERIC
            ).hashes()
        )
        self.own_terms = len(self._hashes)
        self.size = self.own_terms + OOV_HASH_BUCKETS

    def terms(self, words: TokenizedTexts) -> np.ndarray:
        hashes = words.hashes()
        buckets = (hashes % OOV_HASH_BUCKETS).view(np.int64)
        candidates = np.flatnonzero(
            np.isin(
                buckets, (self._hashes % OOV_HASH_BUCKETS).view(np.int64), kind="table"
            )
        )
        vocab_indices = np.minimum(
            np.searchsorted(self._hashes, hashes[candidates]), self.own_terms - 1
        )
        in_vocab = self._hashes[vocab_indices] == hashes[candidates]
        terms = buckets + self.own_terms
        terms[candidates[in_vocab]] = vocab_indices[in_vocab]
        return terms


def _compute_idf(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of every term across all texts. An extra sentinel term holds the document count."""

    def count_doc_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(vocabulary.size + 1, np.int64)
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"].to_pylist(), NOT_ALPHANUMERIC)
            np.add.at(
                frequencies, count_pairs(words.owners(), vocabulary.terms(words))[1], 1
            )
            frequencies[-1] += batch.num_rows
        seen_terms = np.flatnonzero(frequencies)
        yield pa.record_batch({"term": seen_terms, "texts": frequencies[seen_terms]})

    totals = (
        texts.mapInArrow(count_doc_frequencies, "term bigint, texts bigint")
        .groupBy("term")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), vocabulary.size + 1
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


class _TemplateMatcher:
    """Matches texts against the templates' L2-normalised TF-IDF vectors."""

    def __init__(
        self,
        vocabulary: _Vocabulary,
        idf: np.ndarray,
        templates: Sequence[tuple[str, str]],
        min_cosine: float,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._least = min_cosine
        self._names = np.array([name for name, _ in templates], object)
        words = TokenizedTexts(
            [text.encode() for _, text in templates], NOT_ALPHANUMERIC
        )
        template_ids, term_ids, weights = self._unit_vectors(
            words.owners(), vocabulary.terms(words)
        )
        self._templates = np.zeros((len(templates), vocabulary.own_terms))
        self._templates[template_ids, term_ids] = weights

    def best_matches(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best-matching licence and cosine similarity, or None and 0 if nothing matches."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        terms = self._vocabulary.terms(words)
        doc_indices = words.owners()
        cosines = np.zeros((len(texts), len(self._names)))
        for segments, selector in self._units(words, terms):
            self._raise_cosines(
                cosines, segments[selector], terms[selector], doc_indices[selector]
            )
        cosines = np.where(cosines >= self._least, np.round(cosines, 6), 0)
        best_indices = np.argmax(
            np.where(
                self._names == ALL_RIGHTS_RESERVED, cosines * self._least / 2, cosines
            ),
            axis=1,
        )
        best_cosines = cosines[np.arange(len(texts)), best_indices]
        return np.where(best_cosines > 0, self._names[best_indices], None), best_cosines

    def _units(
        self, words: TokenizedTexts, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """Yield per-word segment ids and a word selector for each level: sentence, header and whole text."""
        data = np.frombuffer(words.data, np.uint8)
        breaks = np.flatnonzero(
            (data[:-1] == ord("\n")) | (data[:-1] == ord(".")) & (data[1:] == ord(" "))
        )
        is_sentence_start = (
            np.bincount(
                np.searchsorted(words.starts, breaks), minlength=len(terms) + 1
            )[:-1]
            > 0
        )
        sentence_ids = np.cumsum(is_sentence_start) - 1
        is_license_like = 2 * np.bincount(
            sentence_ids, terms < self._vocabulary.own_terms
        ) > np.bincount(sentence_ids)
        header_ids = np.cumsum(~is_license_like)[sentence_ids] + words.owners()
        yield sentence_ids, slice(None)
        yield header_ids, is_license_like[sentence_ids]
        yield words.owners(), slice(None)

    def _raise_cosines(
        self,
        cosines: np.ndarray,
        segments: np.ndarray,
        terms: np.ndarray,
        doc_indices: np.ndarray,
    ) -> None:
        """Update ``cosines`` in place with the running maximum segment similarity for each text and template."""
        segment_ids, term_ids, weights = self._unit_vectors(segments, terms)
        in_vocab = term_ids < self._vocabulary.own_terms
        # Prune segments early: the norm of a unit vector's in-vocabulary part is an upper bound on its similarity.
        is_candidate = in_vocab & (
            np.bincount(segment_ids, in_vocab * weights**2)[segment_ids]
            >= self._least**2 - 1e-9
        )
        segment_ids = segment_ids[is_candidate]
        term_ids = term_ids[is_candidate]
        weights = weights[is_candidate]
        unique_segments, segment_starts = np.unique(segment_ids, return_index=True)
        segment_docs = doc_indices[np.searchsorted(segments, unique_segments)]
        for template_cosines, template in zip(cosines.T, self._templates):
            np.maximum.at(
                template_cosines,
                segment_docs,
                np.add.reduceat(weights * template[term_ids], segment_starts),
            )

    def _unit_vectors(
        self, segments: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segment_ids, term_ids, counts = count_pairs(segments, terms)
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return (
            segment_ids,
            term_ids,
            weights / np.sqrt(np.bincount(segment_ids, weights**2))[segment_ids],
        )
