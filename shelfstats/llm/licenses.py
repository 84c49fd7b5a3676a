"""Detect licence notices with an exact set-similarity join between sentences and templates.

A *block* is a sentence, which may span several lines. It matches a template if it contains a given percentage of the
template's *tokens*: its distinct words, in any order. Ordinary prose can contain every word of a short template by
chance, so short templates also use their bigrams as tokens. Tokens are sorted by ascending corpus frequency, and three
lossless filters prune nearly all comparisons (Xiao et al., 2008):

- prefix: a matching block contains one of the template's few rarest tokens;
- length: its number of template tokens is at least the required overlap;
- position: enough tokens remain after the first shared token to reach that overlap.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A null or empty text
has no words, no labels and score 0. A block that names several licences gets all their labels.
See the package documentation for how long texts, duplicate rows, empty tables and extra columns are handled. All
document processing runs in the JVM.
"""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfstats.frames import literal_dataframe, once
from shelfstats.functions.lists import names_where, coalesce_empty
from shelfstats.llm.corpus import ascii_lower, row_key, sanitized_text
from shelfstats.schemas import CODES, INT, STRING, columns
from shelfstats.workspace import materialize

DEFAULT_PERCENT = 90
# Templates with fewer distinct words than this are considered short and also use bigrams.
SHORT_TEMPLATE_WORDS = 10
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END = r"[.!?]\s|\n[\x20\t\r]*+\n"

# Licence names that label a text whenever their words appear consecutively.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Distinctive sentences from the standard notices of common licences, by label. ``...`` is a wildcard for other words.
TEMPLATES = {
    "agpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
        "licensed under ... GNU Affero General Public License",
        "SPDX-License-Identifier: ... AGPL",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        "Licensed under ... Apache License",
        "SPDX-License-Identifier: ... Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "SPDX-License-Identifier: ... BSD ... Clause",
    ),
    "cc-by": (
        "licensed under ... CC BY",
        "licensed under ... Creative Commons Attribution",
    ),
    "cc-by-nc": (
        "licensed under ... CC BY-NC",
        "licensed under ... Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "licensed under ... CC BY ... ND",
        "licensed under ... Creative Commons Attribution ... NoDerivatives",
    ),
    "cc-by-sa": (
        "licensed under ... CC BY ... SA",
        "licensed under ... Creative Commons Attribution ... ShareAlike",
    ),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        "licensed under ... GNU General Public License",
        "SPDX-License-Identifier: ... GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ... ISC",
    ),
    "lgpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
        "licensed under ... GNU Lesser General Public License",
        "SPDX-License-Identifier: ... LGPL",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "under ... the MIT License",
        "SPDX-License-Identifier: ... MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: ... MPL",
    ),
    "proprietary": ("All rights reserved",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "CC0 ... Universal ... Public Domain Dedication",
    ),
}

Templates = Mapping[str, Sequence[str]]
_PREFIX_INDEX_SCHEMA = columns(
    token=STRING,
    label=STRING,
    template=STRING,
    wanted=CODES,
    needed=INT,
    wanted_after=INT,
)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def template_tokens(template: str) -> set[str]:
    """Return a template's distinct words, plus its space-joined bigrams if the template is short."""
    words = set(_tokenize(template))
    segments = template.split("...") if len(words) < SHORT_TEMPLATE_WORDS else ()
    return words | {
        " ".join(bigram)
        for segment in segments
        for bigram in pairwise(_tokenize(segment))
    }


def _build_vocabulary(templates: Templates) -> list[str]:
    return sorted(
        {
            token
            for texts in templates.values()
            for text in texts
            for token in template_tokens(text)
        }
    )


def _known_tokens(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a sentence's distinct in-vocabulary words and bigrams. Bigrams are built only at in-vocabulary words."""

    def tokens_at(pos: Column) -> Column:
        bigram = concat(words[pos], lit(" "), get(words, pos + 1))
        return when(bigram.isin(vocabulary), array(words[pos], bigram)).otherwise(
            array(words[pos])
        )

    positions = F.filter(
        sequence(lit(0), size(words)), lambda pos: get(words, pos).isin(vocabulary)
    )
    return array_distinct(flatten(transform(positions, tokens_at)))


def _phrase_positions(phrase: str) -> Column:
    """Return the indices in the ``words`` column at which the phrase starts."""
    words = col("words")
    phrase_words = _tokenize(phrase)

    def starts_phrase(pos: Column) -> Column:
        return array(*(get(words, pos + i) for i in range(len(phrase_words)))) == lit(
            phrase_words
        )

    positions = F.filter(sequence(lit(0), size(words) - 1), starts_phrase)
    return when(array_contains(words, phrase_words[-1]), positions).otherwise(array())


def _parse_documents(docs: DataFrame, templates: Templates) -> DataFrame:
    """Extract each text's phrase matches and the distinct template tokens of its ``blocks`` in a single pass."""
    vocabulary = _build_vocabulary(templates)
    sentences = split(ascii_lower(sanitized_text()), _BLOCK_END)
    sentence_words = transform(
        sentences, lambda sentence: regexp_extract_all(sentence, lit(_WORD), 0)
    )
    block_tokens = transform("split", lambda words: _known_tokens(words, vocabulary))
    positions = flatten("places")
    return (
        docs.select(row_key(), once(sentence_words).alias("split"))
        .select(
            "key", block_tokens.alias("blocks"), once(flatten("split")).alias("words")
        )
        .select(
            "key",
            "blocks",
            "words",
            array(*map(_phrase_positions, PHRASES.values())).alias("places"),
        )
        .select(
            "key",
            "blocks",
            size("words").cast("bigint").alias("n_words"),
            size(positions).cast("bigint").alias("n_phrases"),
            array_min(positions).cast("bigint").alias("first_word"),
            array_max(positions).cast("bigint").alias("last_word"),
            sort_array(
                names_where(
                    {
                        label: size(col("places")[i]) > 0
                        for i, label in enumerate(PHRASES)
                    }
                )
            ).alias("phrase_labels"),
        )
    )


def _find_similar_blocks(
    parsed: DataFrame, templates: Templates, percent: int
) -> DataFrame:
    """Return every ``block`` and ``template`` pair that meets the threshold, once per shared prefix token."""
    if not 0 < percent <= 100:
        raise ValueError("The containment threshold is a percentage above 0")
    blocks = parsed.select("key", posexplode("blocks").alias("block", "tokens"))
    # Collect only one count per template token, since no other token can contribute to an overlap.
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(
        _build_vocabulary(templates), key=lambda token: frequency.get(token, 0)
    )

    index = []
    for label, texts in templates.items():
        for text in texts:
            tokens = sorted(template_tokens(text), key=rarest_first.index)
            min_overlap = math.ceil(percent * len(tokens) / 100)
            prefix = enumerate(tokens[: len(tokens) - min_overlap + 1], 1)
            index += [
                (token, label, text, tokens, min_overlap, len(tokens) - pos)
                for pos, token in prefix
            ]

    prefix_tokens = sorted({token for token, *_ in index})
    sorted_tokens = array_intersect(lit(rarest_first).cast(CODES), "tokens")
    probes = blocks.filter(exists("tokens", lambda token: token.isin(prefix_tokens)))
    overlap = array_intersect("tokens", "wanted").alias("shared")
    return (
        probes.select("*", posexplode(sorted_tokens).alias("place", "token"))
        .join(
            broadcast(
                literal_dataframe(parsed.sparkSession, index, _PREFIX_INDEX_SCHEMA)
            ),
            "token",
        )
        .filter(size("tokens") >= col("needed"))
        .filter(
            1 + least("wanted_after", size("tokens") - col("place") - 1)
            >= col("needed")
        )
        .filter(size(overlap) >= col("needed"))
        .select(
            "key",
            "block",
            "label",
            "template",
            overlap,
            (size(overlap) / size("wanted")).alias("score"),
        )
    )


def _is_maximal_match(match: Column) -> Column:
    """Check that none of the block's ``matches`` covers this match's words with more words or a higher score."""

    def subsumes_match(other: Column) -> Column:
        is_better = (size(other["words"]) > size(match["words"])) | (
            other["score"] > match["score"]
        )
        return is_better & (size(array_except(match["words"], other["words"])) == 0)

    return ~exists("matches", subsumes_match)


def match_templates(
    docs: DataFrame, templates: Templates = TEMPLATES, percent: int = DEFAULT_PERCENT
) -> DataFrame:
    """Return all matches, one row per distinct document, ``block`` and ``template``, with a containment ``score``."""
    pairs = _find_similar_blocks(
        materialize(_parse_documents(docs, templates)), templates, percent
    ).distinct()
    return pairs.select("key.doc_id", "block", "label", "template", "score")


def scan_licenses(
    docs: DataFrame, templates: Templates = TEMPLATES, percent: int = DEFAULT_PERCENT
) -> DataFrame:
    """Return each document's sorted ``labels`` and the ``score`` of its best match, or 0 if there is none.

    Each match contributes its label unless a better match in the same block subsumes its words, as CC BY-NC does for
    CC BY. ``phrase_labels`` are always included in the labels. ``n_phrases`` counts occurrences of ``PHRASES``, and
    ``first_word`` and ``last_word`` are the word indices, out of ``n_words``, where the first and last ones start.
    """
    parsed = materialize(_parse_documents(docs, templates))
    match = struct(
        "label",
        "score",
        F.filter("shared", lambda token: ~token.contains(" ")).alias("words"),
    )
    by_block = (
        _find_similar_blocks(parsed, templates, percent)
        .repartition("key")
        .groupBy("key", "block")
    )
    matches = by_block.agg(collect_set(match).alias("matches"))
    maximal = matches.select("key", inline(F.filter("matches", _is_maximal_match)))
    doc_labels = maximal.groupBy("key").agg(
        collect_set("label").alias("labels"), F.max("score").alias("score")
    )
    labels = sort_array(array_union("phrase_labels", coalesce_empty("labels")))
    scanned = (
        parsed.drop("blocks")
        .join(doc_labels, "key", "left")
        .withColumn("labels", labels)
        .fillna(0.0, "score")
    )
    return scanned.select("key.doc_id", "*").drop("key")
