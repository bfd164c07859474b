"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Every line and every paragraph is normalised to lower-case words and compared
with the templates.  Two sets of bigrams can only be alike if their sizes are, so
most templates are ruled out by size before any bigram is compared.  All of it is
one DataFrame expression per document, without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.decontamination import WORD
from cardiowatch.llm.texts import documents

LIKENESS = 0.8
#: What all BSD licences share: the opening sentence and two conditions.
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
               "the following conditions are met:")
BSD_FIRST = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
             "following disclaimer.")
BSD_SECOND = ("2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
              "following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_TWO = f"{BSD_FIRST} {BSD_SECOND}"
BSD_SHARED = [BSD_OPENING, BSD_FIRST, BSD_SECOND, BSD_TWO, f"{BSD_OPENING} {BSD_TWO}"]
BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
#: Licences by SPDX identifier, each with the notices that usually announce it.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", BSD_THIRD, f"{BSD_TWO} {BSD_THIRD}",
                     f"{BSD_OPENING} {BSD_TWO} {BSD_THIRD}"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def bigrams(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words; a single word stands for itself."""
    pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(1))))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def license_scan(docs: DataFrame, text: str = "text", templates: dict[str, list[str]] = TEMPLATES,
                 likeness: float = LIKENESS, into: str = "licenses") -> DataFrame:
    """Add the sorted identifiers of all licences whose notice is a line or paragraph of the text.

    A unit matches the templates with the highest Dice coefficient, if that is at
    least ``likeness``.  Text that all BSD licences share stands for the
    BSD licence found beside it, or else for BSD-2-Clause.  Null and empty texts have none.  All rows and other
    columns stay; a column that is already named ``into`` is replaced.
    """
    notices = F.array(*(F.struct(F.lit(name).alias("name"), bigrams(_words(F.lit(notice))).alias("grams"))
                        for name, texts in [*templates.items(), *([("BSD", BSD_SHARED)] if "BSD-2-Clause" in templates else [])]
                        for notice in texts))
    units = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n")))
    grams = F.filter(F.transform(F.transform(units, _words), bigrams), lambda g: F.size(g) > 0)

    def alike(g: Column) -> Column:
        near = F.filter(notices, lambda t: (F.size(g) * (2 - likeness) >= F.size(t.grams) * likeness)
                        & (F.size(t.grams) * (2 - likeness) >= F.size(g) * likeness))
        scored = F.transform(near, lambda t: F.struct(
            (F.size(F.array_intersect(g, t.grams)) * 2 / (F.size(g) + F.size(t.grams))).alias("dice"), t["name"].alias("name")))
        return F.filter(scored, lambda s: s.dice >= likeness)

    best = F.transform(F.transform(grams, alike), lambda found: F.array_max(found)["name"])
    best = F.transform(F.array(F.array_distinct(F.array_compact(best))), lambda names: F.when(
        F.exists(names, lambda n: n.startswith("BSD-")), F.array_remove(names, "BSD")).otherwise(
        F.transform(names, lambda n: F.when(n == "BSD", "BSD-2-Clause").otherwise(n))))[0]
    return docs.withColumn(into, F.coalesce(F.array_sort(best), F.array().cast("array<string>")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document announces."""
    found = license_scan(documents(spark, tables_dir, "doc_id", "text"))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))
