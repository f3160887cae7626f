"""Finding licence notices in texts, paragraph by paragraph.

A paragraph is a line, or neighbouring lines over which a notice is wrapped.

A logistic regression over word n-grams tells licence families from each other and
from other prose. It is trained on the notices below, in many shortened and altered
forms, against paragraphs of the corpus. Its probabilities are calibrated on forms
it has not seen. The likeliest family counts whose distinguishing words stand in the
paragraph and one of whose notices is largely present; a paragraph that reads like a
licence but fits no family is reported as an unknown licence.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlens.llm.common import map_batches, sampled_text, texts_of

#: Usual notices by SPDX name of the licence family; reserved rights have no such name.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction."],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD": [
        "Distributed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.", "Released under the ISC License."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons "
              "Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "OFL": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License 2.0.", "Licensed under the Eclipse Public License, version 2.0."],
    "EUPL": ["Licensed under the EUPL, Version 1.2.",
             "Licensed under the European Union Public Licence, version 1.2."],
    "BSL": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Released under the Unlicense."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related "
            "rights to this work.", "This work is dedicated to the public domain under CC0 1.0."],
    "All-Rights-Reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced, stored in a retrieval system or transmitted "
        "in any form or by any means without the prior written permission of the publisher."],
}
#: SPDX identifier by family, for lines that state nothing else.
IDENTIFIERS = {
    "MIT": "MIT", "Apache": "Apache-2.0", "GPL": "GPL-3.0", "LGPL": "LGPL-2.1", "AGPL": "AGPL-3.0",
    "BSD": "BSD-3-Clause", "ISC": "ISC", "MPL": "MPL-2.0", "OFL": "OFL-1.1", "EPL": "EPL-2.0",
    "EUPL": "EUPL-1.2", "BSL": "BSL-1.0", "Unlicense": "Unlicense", "CC0": "CC0-1.0",
    **{name: f"{name}-4.0" for name in NOTICES if name.startswith("CC-BY")}}
#: Titles that stand alone above a licence or in a list.
TITLES = {
    "MIT": ["MIT License"], "Apache": ["Apache License 2.0", "Apache License"],
    "GPL": ["GNU General Public License", "GPL license"], "LGPL": ["GNU Lesser General Public License"],
    "AGPL": ["GNU Affero General Public License"], "BSD": ["BSD License", "Released under the BSD license."],
    "ISC": ["ISC License"], "MPL": ["Mozilla Public License 2.0"], "OFL": ["SIL Open Font License"],
    "EPL": ["Eclipse Public License"], "EUPL": ["European Union Public Licence"],
    "BSL": ["Boost Software License"], "Unlicense": ["The Unlicense"]}
for _family, _name in IDENTIFIERS.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {_name}", f"License: {_name}",
                         *TITLES.get(_family, [])]
#: Words, one of which must stand in a paragraph for it to be named after the family.
DISTINGUISHING = {
    "MIT": ["mit", "free of charge to any person"], "Apache": ["apache"],
    "GPL": ["gpl", "gnu general public"], "LGPL": ["lgpl", "lesser general public"],
    "AGPL": ["agpl", "affero"], "BSD": ["bsd", "source and binary forms"],
    "ISC": ["isc", "with or without fee"], "MPL": ["mpl", "mozilla public"], "OFL": ["ofl", "open font"],
    "EPL": ["epl", "eclipse public"], "EUPL": ["eupl", "european union public"],
    "BSL": ["bsl", "boost software"], "Unlicense": ["unlicense", "free and unencumbered software"],
    "CC0": ["cc0", "public domain", "waived all copyright"],
    "All-Rights-Reserved": ["all rights reserved", "prior written permission"]}
#: The terms of a Creative Commons licence, behind what every such licence is called.
CC_TERMS = re.compile(r"\b(?:cc by|commons attribution)((?: (?:nc|nd|sa|noncommercial|noderivatives"
                      r"|noderivs|sharealike))*)\b")
#: Prose that shares words with notices but grants nothing.
OTHER_PROSE = [
    "The driver lost his license after the accident.", "A license is required to fish in this lake.",
    "The general public may use the library free of charge.", "She works for the public good.",
    "The new version of the software will be released in May.", "He gave his permission to leave.",
    "The apache helicopter landed under fire.", "Copyright law is taught in the third year.",
    "Conditions of use differ from source to source.", "The creative director left the foundation.",
    "All citizens have equal rights.", "The front seats are reserved for guests.",
    "You need a license to drive a car.", "The bar lost its license last year.",
    "Her hunting license expired in May.", "They took away his license and his gun.",
    "A later version of the work was shown to the general public.",
    "Most of the general public preferred version 2 of the film.",
    "The license plate was stolen.", "A pilot has to renew the license every two years."]
FAMILIES = [*NOTICES, None]
#: Punctuation separates words and digits count as zeros.
_TABLE = bytes(48 if 48 <= b < 58 else b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def words_of(paragraph: str) -> list[bytes]:
    return paragraph.lower().encode().translate(_TABLE).split()


def ngrams(words: list[bytes]) -> list[bytes]:
    """All runs of one, two and three words."""
    pairs = [a + b" " + b for a, b in zip(words, words[1:], strict=False)]
    return words + pairs + [a + b" " + b for a, b in zip(pairs, words[2:], strict=False)]


def word_pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:], strict=False))


def is_distinguished(words: list[bytes], family: str) -> bool:
    """Whether a paragraph holds words that only the licences of ``family`` use."""
    text = b" ".join(words).decode()
    if family in DISTINGUISHING:
        return any(f" {phrase} " in f" {text} " for phrase in DISTINGUISHING[family])
    short = {"noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa"}
    return any({short.get(term, term) for term in terms.split()} == set(family.lower().split("-")[2:])
               for terms in CC_TERMS.findall(text))


#: The word pairs of each notice and the number of its family.
NOTICE_PAIRS = [(word_pairs(words_of(text)), i)
                for i, texts in enumerate(NOTICES.values()) for text in texts]


def wrapped_notices(lines: list[list[bytes]], least: float) -> list[tuple[int, int, int]]:
    """(first line, line after the last, family) of notices that run over several lines.

    Together the lines hold at least the share ``least`` of a notice's word pairs, and
    more than any of them alone. A line without words ends a notice. Of overlapping
    runs for one notice, the one with the largest share counts, then the shortest.
    """
    if len(lines) < 2:
        return []
    present, found = word_pairs([word for words in lines for word in words]), []
    for pairs, family in NOTICE_PAIRS:
        if len(pairs & present) < least * len(pairs):
            continue
        # What each line adds: its own pairs, and the one across the break before it.
        across = [{(a[-1], b[0])} & pairs if a and b else set()
                  for a, b in zip([[], *lines], lines, strict=False)]
        own = [pairs & word_pairs(words) for words in lines]
        runs = []
        for first in range(len(lines)):
            if not own[first] and not (first + 1 < len(lines) and across[first + 1]):
                continue
            held, inner, end = set(own[first]), 0, first + 1
            runs.append((-len(held), 1, first))
            # Lines between the first and the last belong to the notice as a whole.
            while end < len(lines) and lines[end] and inner <= 2 * len(pairs):
                held |= own[end] | across[end]
                inner += len(lines[end])
                end += 1
                runs.append((-len(held), end - first, first))
        taken = set()
        for held, size, first in sorted(run for run in runs if -run[0] >= least * len(pairs)):
            if taken.isdisjoint(range(first, first + size)):
                taken.update(range(first, first + size))
                if size > 1:
                    found.append((first, first + size, family))
    return found


class Classifier:
    """Probabilities of the families, the last being "no licence", and the notices' word pairs."""

    def __init__(self, other: list[str], forms: int = 30, steps: int = 200, seed: int = 5):
        random = np.random.default_rng(seed)
        notices = [(words_of(text), i) for i, texts in enumerate(NOTICES.values()) for text in texts]
        self.pairs = [(set(zip(words, words[1:], strict=False)), i) for words, i in notices]
        self.features = {gram: i for i, gram in enumerate(
            dict.fromkeys(gram for words, _ in notices for gram in ngrams(words)))}
        none, prose = len(NOTICES), [words for text in other if (words := words_of(text))]
        examples = []
        for words, family in notices:
            for _ in range(forms):
                # Leaving a word out of a short title would leave no licence.
                kept = [word for word in words if len(words) < 6 or random.random() > 0.08]
                around = prose[random.integers(len(prose))][:random.integers(12)]
                examples.append((kept + around, family))
        examples += [(words, none) for words in prose]
        examples = [examples[i] for i in random.permutation(len(examples))]
        seen = np.zeros((len(examples), len(self.features)), np.float32)
        for row, (words, _) in enumerate(examples):
            seen[row, self.known(words)] = 1
        target = np.eye(none + 1, dtype=np.float32)[[family for _, family in examples]]
        held = len(examples) // 5
        self.weights = np.zeros((len(self.features), none + 1), np.float32)
        self.bias, self.sharpness = np.zeros(none + 1, np.float32), 1.0
        for _ in range(steps):
            error = target[held:] - self.softmax(seen[held:] @ self.weights + self.bias)
            step = seen[held:].T @ error / len(error) - 1e-4 * self.weights
            self.weights += 2 * step
            self.bias += 2 * error.mean(axis=0)
        raw = seen[:held] @ self.weights + self.bias

        def loss(sharpness: float) -> float:
            return -np.log((self.softmax(sharpness * raw) * target[:held]).sum(axis=1) + 1e-9).mean()
        self.sharpness = min(np.linspace(0.25, 4, 31), key=loss)

    @staticmethod
    def softmax(raw: np.ndarray) -> np.ndarray:
        out = np.exp(raw - raw.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def known(self, words: list[bytes]) -> list[int]:
        """The distinct features of a paragraph that notices have too; others weigh nothing."""
        return [self.features[gram] for gram in self.features.keys() & ngrams(words)]

    def probabilities(self, paragraphs: list[list[int]]) -> np.ndarray:
        sizes = np.array([len(x) for x in paragraphs])
        raw = np.zeros((len(paragraphs), len(self.bias)), np.float32)
        if sizes.sum():
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            raw[sizes > 0] = np.add.reduceat(self.weights[np.concatenate(paragraphs).astype(int)], starts)
        return self.softmax(self.sharpness * (raw + self.bias))

    def agreement(self, words: list[bytes], family: int) -> float:
        """The largest share of word pairs of one of the family's notices that occur."""
        found = set(zip(words, words[1:], strict=False))
        return max(len(found & pairs) / len(pairs) for pairs, i in self.pairs if i == family)


    def name(self, words: list[bytes], chances: np.ndarray, least: float) -> tuple[int, float]:
        """The likeliest family that the words bear out, or -1, and its agreement."""
        order = np.argsort(-chances[:-1])
        for family in order[:5].tolist():
            if is_distinguished(words, FAMILIES[family]):
                share = self.agreement(words, family)
                if share >= least:
                    return family, share
        return -1, self.agreement(words, int(order[0]))


def train(documents: DataFrame, sample_texts: int = 300, paragraphs: int = 1_500) -> Classifier:
    """Fit the classifier; ``sample_texts`` texts show what other prose looks like.

    Up to ``paragraphs`` of them are used, without those that hold most of a notice. Of
    a very long text, the sample holds ``SAMPLED_CHARACTERS``.
    """
    rows = documents.where("text IS NOT NULL").select(sampled_text()).take(sample_texts)
    other = []
    for text in (row.text.split("\n") for row in rows):
        lines = [words_of(line) for line in text]
        wrapped = {i for first, end, _ in wrapped_notices(lines, 0.5) for i in range(first, end)}
        for i, words in enumerate(lines):
            found = word_pairs(words)
            if i not in wrapped and all(len(found & pairs) < 0.5 * len(pairs)
                                        for pairs, _ in NOTICE_PAIRS):
                other.append(text[i])
    return Classifier(other[:paragraphs] + 20 * OTHER_PROSE)


def find_licences(documents: DataFrame, threshold: float = 0.5, agreement: float = 0.6) -> DataFrame:
    """(doc_id, paragraph, family, probability, agreement) for every licence notice.

    A paragraph is a line of ``text``, numbered from 0; a notice wrapped over several
    lines is one paragraph with the number of its first. ``family`` is null for a
    paragraph that is likelier than ``threshold`` to be a licence while none of the
    likeliest families has a distinguishing word in it and a notice that agrees with it
    in ``agreement`` of the notice's word pairs. Null
    and empty texts have no paragraphs; a table without texts gives no rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(train(documents))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        classifier, found = sent.value, []
        for row, text in enumerate(texts_of(batch)):
            lines = [words_of(line) for line in text.split("\n")]
            runs = wrapped_notices(lines, agreement)
            judged = [*(sum(lines[first:end], []) for first, end, _ in runs), *lines]
            chances = classifier.probabilities([classifier.known(words) for words in judged])
            within, paragraphs = {}, []  # the family of the wrapped notice that a line is part of
            for place in np.flatnonzero(1 - chances[:, -1] >= threshold):
                family, share = classifier.name(judged[place], chances[place], agreement)
                named = FAMILIES[family]
                line = int(place) - len(runs)
                if line < 0:
                    line, end, expected = runs[place]
                    if family != expected or not within.keys().isdisjoint(range(line, end)):
                        continue
                    within.update(dict.fromkeys(range(line, end), named))
                elif line in within and named in (None, within[line]):
                    continue
                paragraphs.append((row, line, named, 1 - float(chances[place, -1]), share))
            found += sorted(paragraphs, key=lambda paragraph: paragraph[1])
        rows, *columns = zip(*found, strict=True) if found else [[]] * 5
        kinds = [pa.int32(), pa.string(), pa.float64(), pa.float64()]
        return pa.record_batch(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())),
             *(pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True))],
            ["doc_id", "paragraph", "family", "probability", "agreement"])
    return map_batches(documents.select("doc_id", "text"), run,
                       "doc_id long, paragraph int, family string, probability double, agreement double")
