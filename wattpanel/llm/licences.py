"""Find licence notices in texts by the Dice coefficient of word bigrams with licence templates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Licence identifiers and the notices by which texts name them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def _bigrams(text: str) -> str:
    """SQL for the distinct word bigrams of a text. Words are runs of letters and digits in lower case.

    The words are bound as `w`, so that they are split once and not again for each bigram."""
    words = f"split(trim(regexp_replace(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+', ' ')), ' ')"
    return f"transform(array({words}), w -> if(size(w) < 2, array(), array_distinct(transform(sequence(1, size(w) - 1), i -> concat(w[i - 1], ' ', w[i])))))[0]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` reads it."""
    return F.transform(F.array(value), body)[0]


def _plain(text: str) -> str:
    """SQL for a text's words with single spaces between them."""
    return f"trim(regexp_replace({text}, '[^\\\\p{{L}}\\\\p{{N}}]+', ' '))"


def _runs(text: str, templates: list[Row], percent: int) -> Column:
    """Runs of words anywhere in a text that read like a template, as structs with the numbers of their
    `first` and `last` word. Of runs that share words the best one counts, of equal ones that of the
    longest template, and then the one closest to it in length.

    A run needs `need` bigrams of its template within `span` words, so only such places are compared. The
    best run begins and ends with a bigram of the template."""
    known = F.array(*(
        F.struct(
            F.lit(r["licence"]).alias("licence"), F.array(*map(F.lit, r["grams"])).alias("grams"),
            F.lit(-(-percent * len(r["grams"]) // (200 - percent))).alias("need"),
            F.lit((200 - percent) * r["words"] // percent).alias("span"), F.lit(r["words"]).alias("words"))
        for r in templates))
    every = sorted({g for r in templates for g in r["grams"]})
    none = F.array().cast("array<int>")

    def of_template(grams: Column, near: Column, t: Column) -> Column:
        def from_place(places: Column, k: Column) -> Column:
            def to_place(e: Column) -> Column:
                ours = F.array_distinct(F.slice(grams, places[k] + 1, places[e] - places[k] + 1))
                return _let(ours, lambda g: F.struct(
                    (-2 * F.size(F.array_intersect(g, t.grams)) / (F.size(g) + F.size(t.grams))).alias("less"), (-F.size(t.grams)).alias("shorter"),
                    t.licence.alias("licence"), F.abs(places[e] - places[k] + 2 - t.words).alias("longer"), places[k].alias("first"), (places[e] + 1).alias("last")))

            ends = F.sequence(k + t.need - 1, F.least(F.size(places), k + t.span) - 1)
            return F.array_min(F.transform(F.filter(ends, lambda e: places[e] - places[k] < t.span), to_place))

        def compare(places: Column) -> Column:
            starts = F.when(F.size(places) >= t.need, F.sequence(F.lit(0), F.size(places) - t.need)).otherwise(none)
            close = F.filter(starts, lambda k: places[k + t.need - 1] - places[k] < t.span)
            return F.filter(F.transform(close, lambda k: from_place(places, k)), lambda r: r.less * -100 >= percent)

        return _let(F.filter(near, lambda i: F.array_contains(t.grams, grams[i])), compare)

    def apart(runs: Column) -> Column:
        return F.aggregate(F.array_sort(runs), F.filter(runs, lambda r: F.lit(False)), lambda kept, r: F.when(
            F.exists(kept, lambda k: (k.first <= r.last) & (r.first <= k.last)), kept).otherwise(F.concat(kept, F.array(r))))

    def of_text(grams: Column) -> Column:
        places = F.when(F.size(grams) > 0, F.sequence(F.lit(0), F.size(grams) - 1)).otherwise(none)
        near = F.filter(places, lambda i: grams[i].isin(every))
        return _let(_let(near, lambda n: F.flatten(F.transform(known, lambda t: of_template(grams, n, t)))), apart)

    words = F.split(F.lower(F.expr(_plain(text))), " ")
    return _let(words, lambda w: _let(F.when(F.size(w) > 1, F.transform(
        F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.concat(w[i - 1], F.lit(" "), w[i]))).otherwise(F.array().cast("array<string>")), of_text))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Every licence notice: `doc_id`, the `line` it begins in (from 0), `licence`, `dice` and `notice`.

    A line and a template are compared by their distinct word bigrams. With sizes a and b, their Dice
    coefficient is at most 2 min(a, b) / (a + b), so a line is only compared with templates of a close
    size, and most lines with none. The best template counts, of equal ones the first in the alphabet.
    Notices that go over several lines or stand within a longer one are found as runs of words, unless
    one of their lines already names the same licence by itself.
    Null and empty texts have no notice; a null id is kept, and every row is a document of its own."""
    table = docs.sparkSession.createDataFrame(TEMPLATES, "licence string, template string")
    templates = table.select("licence", F.expr(_bigrams("template")).alias("grams"), F.size(F.split(F.expr(_plain("template")), " ")).alias("words")).collect()
    known = F.array(*(F.struct(F.lit(r["licence"]).alias("licence"), F.array(*map(F.lit, r["grams"])).alias("grams")) for r in templates))

    def best(ours: Column) -> Column:
        close = F.filter(known, lambda t: F.least(F.size(ours), F.size(t.grams)) * 200 >= percent * (F.size(ours) + F.size(t.grams)))
        return F.array_min(F.transform(close, lambda t: F.struct(
            (-2 * F.size(F.array_intersect(ours, t.grams)) / (F.size(ours) + F.size(t.grams))).alias("less"), t.licence.alias("licence"))))

    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line", "notice"))
    read = lines.withColumn("best", F.transform(F.array(F.expr(_bigrams("notice"))), best)[0])
    whole = read.where(F.col("best.less") * -100 >= percent).select(
        "doc_id", "line", "best.licence", (-F.col("best.less")).alias("dice"), "notice")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    runs = texts.select("doc_id", "text", F.explode(_runs("text", templates, percent)).alias("run"))
    runs = runs.withColumn("lines", F.split("text", "\n")).withColumn("sizes", F.expr(f"transform(lines, l -> size(array_remove(split({_plain('l')}, ' '), '')))"))
    line_of = "aggregate(sizes, struct(0 as words, -1 as line), (a, n) -> if(a.words > {0}, a, struct(a.words + n as words, a.line + 1 as line))).line"
    runs = runs.withColumn("line", F.expr(line_of.format("run.first"))).withColumn("end", F.expr(line_of.format("run.last")))
    runs = runs.withColumn("within", F.expr("slice(lines, line + 1, end - line + 1)"))
    named = F.transform(F.expr(f"transform(within, l -> {_bigrams('l')})"), best)
    runs = runs.where(~F.exists(named, lambda b: F.coalesce((b.less * -100 >= percent) & (b.licence == F.col("run.licence")), F.lit(False))))
    wording = f"array_join(slice(split({_plain('text')}, ' '), run.first + 1, run.last - run.first + 1), '[^\\\\p{{L}}\\\\p{{N}}]+')"
    return whole.union(runs.select(
        "doc_id", "line", "run.licence", (-F.col("run.less")).alias("dice"), F.expr(f"regexp_extract(array_join(within, '\n'), {wording}, 0)").alias("notice")))
