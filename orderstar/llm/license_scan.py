"""Licence notices in documents, by Dice coefficient over word bigrams; DataFrame functions only.

Every line, and every paragraph of several lines, is normalised to lower-case words and compared to the templates whose
size could reach the threshold at all: two texts of m and n bigrams share at most the smaller number of them. Most prose
is set aside before that, as it has none of the words of which a close text must have one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Notices, standard headers and telling paragraphs of common licences, by SPDX expression.
TEMPLATES = [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Words that tell a licence from other prose too badly to search for.
COMMON_WORDS = set("a and any are as at be by for from if in is it not of or the this to under was will with you".split())


def template_bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(text: str, min_dice: float) -> set[str]:
    """Words of a template of which every text that reaches the threshold has at least one.

    Such a text shares at least a certain number of bigrams with the template. So words are chosen until fewer than
    that are left without any of them.
    """
    left = [b.split() for b in template_bigrams(text)]
    least, chosen = len(left) * min_dice / (2 - min_dice), set()
    while left and len(left) >= least - 1e-9:
        words = sorted({w for b in left for w in b})
        chosen.add(max(words, key=lambda w: (w not in COMMON_WORDS, sum(w in b for b in left), len(w))))
        left = [b for b in left if not chosen & set(b)]
    return chosen


def _best(bigrams: Column, size: Column, templates: list[tuple[str, str]], min_dice: float) -> Column:
    """The greatest pair of Dice coefficient and licence, of the templates of a suitable size; null if there is none."""
    scores = []
    for name, text in templates:
        own = template_bigrams(text)
        shortest, longest = len(own) * min_dice / (2 - min_dice), len(own) * (2 - min_dice) / min_dice
        dice = 2 * F.size(F.array_intersect(bigrams, F.array(*map(F.lit, own)))) / (size + len(own))
        scores.append(F.when(size.between(shortest, longest), F.struct(dice.alias("dice"), F.lit(name).alias("license"))))
    return F.array_max(F.array(*scores))


def license_notices(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """One row per line or paragraph that matches a template: `id`, `license`, `dice`, `notice` (as written).

    A bigram counts once as shared, and as often as it occurs in the size of the text, so repetition counts against a
    match. Of equal coefficients the last licence in the alphabet is taken. Null and empty texts and texts of one word
    match nothing. A line that occurs twice gives two rows, as do rows that repeat an id. Other columns play no part.
    """
    smallest = min(len(template_bigrams(t)) for _, t in templates) * min_dice / (2 - min_dice)
    largest = max(len(template_bigrams(t)) for _, t in templates) * (2 - min_dice) / min_dice
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    # Lines without letters and digits part paragraphs, for notices often stand in comments.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*+\n"), lambda p: F.trim(p).contains("\n"))
    parts = docs.select("id", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("notice"))
    plain = parts.withColumn("plain", F.trim(F.regexp_replace(F.lower("notice"), r"[^\p{L}\p{N}]+", " ")))
    size = F.length("plain") - F.length(F.translate("plain", " ", ""))  # a space between the words of each bigram
    sized = plain.withColumn("size", size).where(F.col("size").between(smallest, largest))
    words = F.split("plain", " ")
    telling = sorted(set().union(*(telling_words(t, min_dice) for _, t in templates)))
    sized = sized.where(F.arrays_overlap(words, F.array(*map(F.lit, telling))))
    bigrams = F.zip_with(F.slice(words, 1, F.col("size")), F.slice(words, 2, F.col("size")), lambda a, b: F.concat_ws(" ", a, b))
    best = sized.withColumn("bigrams", bigrams).withColumn("best", _best(F.col("bigrams"), F.col("size"), templates, min_dice))
    return best.where(F.col("best.dice") >= min_dice).select("id", "best.license", "best.dice", "notice")
