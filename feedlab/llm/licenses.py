"""License scan: find license phrases and notices in texts by diagonal voting.

Every text is cut into word pairs, and Spark joins the hashes of all pairs to
the positions of the same pairs in a small table of templates.  A hit of text
word ``p`` on template word ``q`` votes for the diagonal ``p - q``: a template
that stands in the text unchanged puts all its votes on one diagonal, and one
with words added or left out puts them on neighbouring diagonals.  From every
diagonal on, the next few are merged, and such a band counts once it has been
verified to hold enough of the template's word pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlab.llm.words import Alphabet, alphabet, in_slices, windows, words
from feedlab.plans.inputs import materialize

SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
"""Words are letters, digits and everything beyond ASCII, after A-Z is lower-cased."""

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
"""Phrases that name a license wherever their words stand together."""

NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except"
    " in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee"
    " is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the creative commons attribution": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "all rights reserved": "proprietary",
}
"""Opening words of license notices, found even when a few words differ."""

TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files the software to deal in the software without restriction"
    " including without limitation the rights to use copy modify merge publish distribute sublicense"
    " and or sell copies of the software and to permit persons to whom the software is furnished to do so"
    " subject to the following conditions the above copyright notice and this permission notice shall be"
    " included in all copies or substantial portions of the software the software is provided as is without"
    " warranty of any kind express or implied including but not limited to the warranties of merchantability"
    " fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders"
    " be liable for any claim damages or other liability whether in an action of contract tort or otherwise"
    " arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met 1 redistributions of source code must retain the above"
    " copyright notice this list of conditions and the following disclaimer 2 redistributions in binary form"
    " must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
    " documentation and or other materials provided with the distribution this software is provided by the"
    " copyright holders and contributors as is and any express or implied warranties including but not limited"
    " to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no"
    " event shall the copyright holder or contributors be liable for any direct indirect incidental special"
    " exemplary or consequential damages including but not limited to procurement of substitute goods or"
    " services loss of use data or profits or business interruption however caused and on any theory of"
    " liability whether in contract strict liability or tort including negligence or otherwise arising in any"
    " way out of the use of this software even if advised of the possibility of such damage": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee"
    " is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    " the software is provided as is and the author disclaims all warranties with regard to this software"
    " including all implied warranties of merchantability and fitness in no event shall the author be liable for"
    " any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use"
    " data or profits whether in an action of contract negligence or other tortious action arising out of or in"
    " connection with the use or performance of this software": "isc",
}
"""Whole license texts, found also when their opening words were changed."""

_BITS = 64


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES | TEXTS,
    min_share: float = 0.8,
    max_shift: int = 8,
) -> DataFrame:
    """One row per document with what licenses its text names.

    Columns: ``doc_id``, ``n_words``, ``n_phrases`` (places where a phrase
    stands whole), ``first_word`` and ``last_word`` (the smallest and largest
    start of such a place, words counted from 0, or null), ``phrase_labels``
    and ``labels`` (with those of notices; distinct, sorted, comma-joined,
    empty if none) and ``score`` (the largest verified share of a template's
    word pairs, 0 to 1).

    A notice counts when ``min_share`` of its word pairs lie on diagonals that
    are at most ``max_shift`` apart, or half its length if that is less.  So up
    to that many words may have been added to it or left out.  Templates may
    have any length from two words on; each 64 words take one more column.
    A null text has no words.  Rows that share an id are taken as one
    document, and so are rows without an id.  Other columns are not read.
    """
    templates = _template_pairs(phrases, notices, alphabet(SEPARATORS, fold_case=True))
    found = [f"found{i}" for i in range(1 + max((row[2] for row in templates), default=0) // _BITS)]
    votes = materialize(_votes(docs, id_col, text_col, templates, found))
    whole = F.col("is_phrase") & (_n_found(found) == F.col("n_pairs"))
    by_phrase = votes.groupBy("doc_id").agg(
        F.coalesce(F.max("last_at") + 1, F.lit(0)).cast("long").alias("n_words"),
        F.count_if(whole).alias("n_phrases"),
        F.min(F.when(whole, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("diagonal"))).cast("long").alias("last_word"),
        F.collect_set(F.when(whole, F.col("label"))).alias("of_phrases"),
    )
    by_notice = (
        _notice_bands(votes, found, min_share, max_shift)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("of_notices"), F.max("share").alias("share"))
    )
    names = lambda labels: F.concat_ws(",", F.array_sort(labels))
    none = F.array().cast("array<string>")
    return by_phrase.join(by_notice.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        "n_words",
        "n_phrases",
        "first_word",
        "last_word",
        names(F.col("of_phrases")).alias("phrase_labels"),
        names(F.array_union("of_phrases", F.coalesce("of_notices", none))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _n_found(found: list[str]) -> Column:
    """Number of a template's word pairs that are marked in the columns ``found``."""
    return sum((F.coalesce(F.bit_count(part), F.lit(0)) for part in found), F.lit(0))


def _votes(docs: DataFrame, id_col: str, text_col: str, template_rows: list[tuple], found: list[str]) -> DataFrame:
    """Votes by document, template and diagonal; pairs that no template has make one row per document."""
    letters = alphabet(SEPARATORS, fold_case=True)
    templates = docs.sparkSession.createDataFrame(
        template_rows, "pair long, template int, template_at int, n_pairs int, label string, is_phrase boolean"
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pairs = texts.mapInArrow(lambda batches: _pair_hashes(batches, letters), "doc_id long, pairs array<long>")
    bit = F.expr(f"shiftleft(1L, template_at % {_BITS})")
    part = F.floor(F.col("template_at") / _BITS)
    return (
        pairs.select("doc_id", F.posexplode_outer("pairs").alias("at", "pair"))
        .join(F.broadcast(templates), "pair", "left")  # as many rows as the templates have words
        .groupBy("doc_id", "template", "n_pairs", "label", "is_phrase", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.max("at").alias("last_at"), *[F.bit_or(F.when(part == i, bit)).alias(name) for i, name in enumerate(found)])
    )


def _notice_bands(votes: DataFrame, found: list[str], min_share: float, max_shift: int) -> DataFrame:
    """Notices verified on bands of neighbouring diagonals: ``doc_id, template, label, share``."""
    # Bands of short notices are narrower, so diagonals are stretched until every band has the same width.
    width = math.lcm(*range(1, max_shift + 1))
    stretch = F.expr(f"coalesce(try_divide({width}, least({max_shift}, (n_pairs + 1) div 2)), {width + 1})").cast("long")
    band = Window.partitionBy("doc_id", "template").orderBy("place").rangeBetween(0, width)
    return (
        votes.where(~F.col("is_phrase"))
        .withColumn("place", F.col("diagonal") * stretch)
        .withColumns({part: F.bit_or(part).over(band) for part in found})
        .select("doc_id", "template", "label", (_n_found(found) / F.col("n_pairs")).alias("share"))
        .where(F.col("share") >= min_share)
    )


def _template_pairs(phrases: dict[str, str], notices: dict[str, str], letters: Alphabet) -> list[tuple]:
    rows = []
    for template, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        pair, whole = windows(words(pa.array([text]), letters), 2)
        pair = pair[whole].view(np.int64).tolist()
        if not pair:
            raise ValueError(f"a template has two words or more: {text!r}")
        rows += [(key, template, at, len(pair), label, template < len(phrases)) for at, key in enumerate(pair)]
    return rows


def _pair_hashes(batches: Iterator[pa.RecordBatch], letters: Alphabet) -> Iterator[pa.RecordBatch]:
    """The hash of each word with the next; the last word of a text has a null."""
    for batch in in_slices(batches):
        found = words(batch.column("text"), letters)
        pair, whole = windows(found, 2)
        values = pa.array(pair.view(np.int64), mask=~whole)
        lists = pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), values)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "pairs"])
