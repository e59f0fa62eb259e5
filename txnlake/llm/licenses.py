"""Detect the licence of every file in a directory tree, using only Spark built-in functions.

Licence text is matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. A file without its own licence inherits from the nearest ancestor directory with a licence file,
found by joining the ancestors of each distinct directory to the directories that contain one.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.corpus import text_or_empty
from txnlake.llm.license_templates import TEMPLATES
from txnlake.operators.joins import KEY_ROW_COUNT, key_row_count, lookup_join
from txnlake.scratch import store

MIN_SIMILARITY = 0.5
# Assigned to a licence file that matches no template. It overrides licences from ancestor directories.
UNRECOGNISED = "NOASSERTION"

# Licence file names, and keywords that identify the non-contiguous lines of a licence notice.
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORDS = (
    "creative commons",
    "licence",
    "license",
    "permission",
    "public domain",
    "redistribut",
    "rights reserved",
    "warrant",
)
# Copyright statements are stripped because the year and owner do not help identify the licence.
_COPYRIGHT_PATTERN = (
    r"(?:copyright|\(c\)|©)[ (c)©]*[0-9]{4}[^\n]{0,80}?(?=all rights|\. |\n|$)"
)
_WORD_PATTERN = "[a-z0-9]+"
# Upper bound on (1 + ln n)^2 / n, the squared TF weight per occurrence of a term that occurs n times.
_REPEAT_BOUND = 1.5


def _extract_passages(
    text: Column, is_license_file: Column, prefilter_pattern: str
) -> Column:
    """Extract candidate passages. A header can be a line, a paragraph or non-contiguous lines anywhere in the file."""
    keyword_pattern = "|".join(_LICENSE_KEYWORDS)

    def matches_prefilter(passage: Column) -> Column:
        return F.regexp_replace(passage, _COPYRIGHT_PATTERN, "").rlike(
            prefilter_pattern
        )

    def append_joined_lines(lines: Column) -> Column:
        return F.array_append(lines, F.array_join(lines, "\n"))

    line_passages = F.flatten(
        F.transform(
            F.array(F.filter(F.split(text, "\n"), matches_prefilter)),
            append_joined_lines,
        )
    )
    keyword_lines = F.array_join(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(keyword_pattern)), "\n"
    )
    block_passages = F.concat(
        F.split(text, r"\n[^a-z0-9\n]*\n"),
        F.array(keyword_lines, F.when(is_license_file, text)),
    )
    return F.when(
        matches_prefilter(text) | text.rlike(keyword_pattern),
        F.array_distinct(
            F.concat(line_passages, F.filter(block_passages, matches_prefilter))
        ),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(text, _COPYRIGHT_PATTERN, ""), F.lit(_WORD_PATTERN), 0
    )


def _unigrams_and_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words,
        F.array_compact(
            F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
        ),
    )


def _oov_idf(templates: Mapping[str, Sequence[str]]) -> float:
    return math.log(len(templates) + 1) + 1


def _index(templates: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build an inverted index: each `term` with its `idf` and its `postings` in the L2-normalised template vectors."""
    template_counts = []
    for license_id, texts in templates.items():
        for text in (*texts, f"SPDX-License-Identifier: {license_id}"):
            words = re.findall(_WORD_PATTERN, text.lower())
            template_counts.append(
                (license_id, Counter([*words, *map(" ".join, zip(words, words[1:]))]))
            )
    license_frequency = Counter(
        term
        for _, term in {
            (license_id, term)
            for license_id, term_counts in template_counts
            for term in term_counts
        }
    )
    idf = {
        term: math.log((len(templates) + 1) / (count + 1)) + 1
        for term, count in license_frequency.items()
    }
    postings = {term: [] for term in idf}
    for template_id, (license_id, term_counts) in enumerate(template_counts):
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append(
                {
                    "template": template_id,
                    "license": license_id,
                    "weight": weight / norm,
                    "norm": norm,
                }
            )
    return [
        {"term": term, "idf": idf[term], "postings": postings[term]}
        for term in sorted(idf)
    ]


def _select_prefilter_terms(
    templates: Mapping[str, Sequence[str]], min_similarity: float
) -> set[str]:
    """Select terms such that any passage matching a template contains at least one of them.

    Cosine similarity is bounded by the norm of the template vector restricted to the shared terms. Terms are
    therefore skipped, short and low-IDF ones first, while their norm stays below the threshold in every template.
    """

    def estimate_rarity(entry: dict) -> float:
        words = entry["term"].split()
        return sum(map(len, words)) * len(words) * math.sqrt(entry["idf"])

    # Similarities are rounded to six decimal places before they are compared.
    max_squared_norm = max(min_similarity - 1e-6, 0) ** 2
    prefilter_terms = set()
    skipped_squared_norms = Counter()
    for entry in sorted(_index(templates), key=estimate_rarity):
        squared_weights = {
            posting["template"]: posting["weight"] ** 2 for posting in entry["postings"]
        }
        if all(
            skipped_squared_norms[template_id] + squared_weight < max_squared_norm
            for template_id, squared_weight in squared_weights.items()
        ):
            skipped_squared_norms.update(squared_weights)
        else:
            prefilter_terms.add(entry["term"])
    return prefilter_terms


def _build_trie_regex(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the terms. The trie structure keeps matching cheap for many terms."""

    def build_subpattern(suffixes: Iterable[str]) -> str:
        alternatives = [
            char
            and char.replace(" ", "[^a-z0-9]++")
            + build_subpattern(suffix[1:] for suffix in group)
            for char, group in groupby(sorted(suffixes), lambda suffix: suffix[:1])
        ]
        return (
            alternatives[0]
            if len(alternatives) == 1
            else f"(?:{'|'.join(alternatives)})"
        )

    return f"(?<![a-z0-9]){build_subpattern(terms)}(?![a-z0-9])"


def _within_reach(
    passages: Column, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> Column:
    """Prune passages whose cosine upper bound (in-vocabulary norm / total norm) is below `min_similarity`."""
    index = sorted(_index(templates), key=itemgetter("idf"))
    vocabulary = [entry["term"] for entry in index]

    def idf_squared(term: Column) -> Column:
        idf_groups = groupby(index, itemgetter("idf"))
        return F.coalesce(
            *[
                F.when(term.isin([entry["term"] for entry in group]), idf**2)
                for idf, group in idf_groups
            ]
        )

    def can_match(terms: Column) -> Column:
        vocab_terms = F.filter(terms, lambda term: term.isin(vocabulary))
        max_vocab_squared_norm = (
            F.aggregate(
                vocab_terms, F.lit(0.0), lambda acc, term: acc + idf_squared(term)
            )
            * _REPEAT_BOUND
        )
        min_oov_squared_norm = (
            F.size(F.array_except(terms, vocab_terms)) * _oov_idf(templates) ** 2
        )
        return (
            max_vocab_squared_norm
            >= (max_vocab_squared_norm + min_oov_squared_norm) * min_similarity**2
        )

    return F.filter(
        passages,
        lambda passage: F.exists(
            F.transform(F.array(_tokenize(passage)), _unigrams_and_bigrams), can_match
        ),
    )


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, float]:
    """Return the templates' inverted index as a DataFrame, and the IDF for out-of-vocabulary terms."""
    index_json = json.dumps(_index(templates))
    posting_type = (
        "struct<template: int, license: string, weight: double, norm: double>"
    )
    entries = F.from_json(
        F.lit(index_json),
        f"array<struct<term: string, idf: double, postings: array<{posting_type}>>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries)), _oov_idf(
        templates
    )


def _find_best_matches(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each distinct `wording` hash that matches a template."""
    template_vectors, oov_idf = _build_template_vectors(files.sparkSession, templates)
    distinct_wordings = (
        files.filter("wording is not null")
        .groupBy("wording")
        .agg(F.first("passages").alias("all"), key_row_count())
    )
    passages = distinct_wordings.select(
        "wording", KEY_ROW_COUNT, F.posexplode("all").alias("passage", "text")
    )
    passage_keys = ["wording", KEY_ROW_COUNT, "passage"]
    words = _tokenize(F.col("text"))
    terms = passages.withColumn("words", words).select(
        *passage_keys, F.explode(_unigrams_and_bigrams(F.col("words"))).alias("term")
    )
    term_counts = terms.groupBy(*passage_keys, "term").count()

    # Append a null posting to every term so the same aggregation also computes the passage's squared norm.
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(oov_idf))
    postings = F.explode(F.array_append(F.coalesce("postings", F.array()), F.lit(None)))
    joined_terms = term_counts.join(F.broadcast(template_vectors), "term", "left")
    weight_pairs = joined_terms.select(
        *passage_keys, weight.alias("own"), postings.alias("to")
    )
    dot_products = weight_pairs.groupBy(
        *passage_keys, "to.template", "to.license", "to.norm"
    ).agg(F.sum(F.col("own") * F.coalesce("to.weight", "own")).alias("dot"))
    template_match = F.when(
        F.col("template").isNotNull(),
        F.struct(F.round("dot", 9).alias("dot"), "license", "norm"),
    )
    scored = dot_products.groupBy(*passage_keys).agg(
        F.sqrt(F.max(F.when(F.col("template").isNull(), F.col("dot")))).alias("length"),
        F.max(template_match).alias("nearest"),
    )
    similarity = F.round(F.col("nearest.dot") / F.col("length"), 6)
    # Rank a close match of a full licence above a match of one of its lines, such as "All rights reserved".
    ranking_score = similarity**4 * F.col("nearest.norm")
    best_match = F.max(
        F.struct(
            ranking_score, F.col("nearest.license"), similarity.alias("similarity")
        )
    )
    matches = (
        scored.filter(similarity >= min_similarity)
        .groupBy("wording", KEY_ROW_COUNT)
        .agg(best_match.alias("best"))
    )
    return matches.select("wording", KEY_ROW_COUNT, "best.license", "best.similarity")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return as `above` the best match from the nearest directory with a licence file at or above each `directory`."""
    license_info = F.struct(
        "similarity", "license", F.col("path").alias("license_path")
    )
    licenses_by_dir = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    path_segments = F.col("directory")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(path_segments)),
        lambda depth: F.slice(path_segments, 1, depth),
    )
    directories = (
        files.filter(path_segments.isNotNull())
        .groupBy("directory")
        .agg(F.count("*").alias("files"))
    )
    dir_ancestors = directories.select(
        "*", F.posexplode(ancestors).alias("depth", "ancestor")
    )
    ancestor_licenses = lookup_join(
        dir_ancestors,
        licenses_by_dir.agg(F.max(license_info).alias("above")),
        ["ancestor"],
        ["directory"],
        "inner",
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("above", "depth").alias("above"), F.max("files").alias(KEY_ROW_COUNT)
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each file from its `doc_id`, `path` and `text`.

    Returns `doc_id`, `path`, `license`, `similarity`, `origin` ('header', 'license_file' or 'inherited') and
    `license_path`, the file that declares the licence. The last four are null if no licence applies.

    Paths are split on slashes, ignoring empty segments. A row without a path cannot inherit a licence, and
    one without text can only inherit. If a directory has several licence files, the closest match is
    inherited, with ties going to the name that sorts last. Duplicate rows are preserved.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    path_segments = F.array_remove(F.split("path", "/"), "")
    lowercased = files.select("doc_id", "path", F.lower(text_or_empty()).alias("text"))
    passages = _extract_passages(
        F.col("text"),
        is_license_file,
        _build_trie_regex(_select_prefilter_terms(templates, min_similarity)),
    )
    file_passages = store(
        lowercased.select(
            "doc_id",
            "path",
            F.slice(
                path_segments, 1, F.greatest(F.size(path_segments) - 1, F.lit(0))
            ).alias("directory"),
            is_license_file.alias("is_license_file"),
            _within_reach(passages, templates, min_similarity).alias("passages"),
        ).withColumn(
            "wording",
            F.when(
                F.size("passages") > 0, F.unhex(F.md5(F.array_join("passages", "\0")))
            ),
        )
    )
    matches = _find_best_matches(file_passages, templates, min_similarity)
    without_passages, with_passages = (
        file_passages.drop("passages").filter(f"wording is {null_check}")
        for null_check in ("null", "not null")
    )
    file_licenses = lookup_join(
        with_passages, matches, ["wording"], ["doc_id", "path"]
    ).unionByName(without_passages, allowMissingColumns=True)
    file_licenses = store(
        file_licenses.withColumn(
            "license",
            F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED)),
        )
    )

    has_own_license = F.col("license").isNotNull()
    license_info = F.struct(
        "similarity", "license", F.col("path").alias("license_path")
    )
    origin = F.when(F.col("is_license_file"), "license_file").when(
        has_own_license, "header"
    )
    return (
        lookup_join(
            file_licenses,
            _resolve_inherited_licenses(file_licenses),
            ["directory"],
            ["doc_id", "path"],
        )
        .withColumn("origin", origin.when(F.col("above").isNotNull(), "inherited"))
        .withColumn(
            "final", F.when(has_own_license, license_info).otherwise(F.col("above"))
        )
        .select(
            "doc_id",
            "path",
            "final.license",
            "final.similarity",
            "origin",
            "final.license_path",
        )
    )
