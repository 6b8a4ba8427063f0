"""Finds licence notices in texts with ordered signature rules.

Rules are regular expressions over a text's folded words, so line breaks and punctuation don't
matter.  An automaton of phrases, derived from the rules, reads each text once and selects the few rules that can match.
Rules are ordered: a licence identifier tag outranks a grant, a grant outranks a link, and a link
outranks a bare name.  A detection that lies inside one of an equal or higher rank is suppressed,
so a text under the "GNU Lesser General Public License v3" is not also reported as under the GPL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import table
from reelrank.llm.words import spaced

#: Phrases that are always labelled, wherever their words stand together.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

L = "licen[cs]e"
V = "(?: v| version)? ?"
#: Label of each licence, and its name, identifier and address as patterns over words.
SIGNATURES = [
    ("mit", f"mit(?: x11| expat)? {L}", "mit", "opensource org licenses mit"),
    ("apache-2.0", f"apache(?: software)? {L}{V}2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("apache-1.1", f"apache(?: software)? {L}{V}1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("gpl-1.0", f"(?:gnu )?(?:general public {L}|gpl){V}1(?: 0)?", "gpl 1 0", "gnu org licenses(?: old licenses)? gpl 1 0"),
    ("gpl-2.0", f"(?:gnu )?(?:general public {L}|gpl){V}2(?: 0)?", "gpl 2 0", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3.0", f"(?:gnu )?(?:general public {L}|gpl){V}3(?: 0)?", "gpl 3 0", "gnu org licenses gpl 3 0"),
    ("lgpl-2.0", f"(?:gnu )?(?:library general public {L}|lgpl){V}2(?: 0)?", "lgpl 2 0", "gnu org licenses old licenses lgpl 2 0"),
    ("lgpl-2.1", f"(?:gnu )?(?:lesser general public {L}|lgpl){V}2 1", "lgpl 2 1", "gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl-3.0", f"(?:gnu )?(?:lesser general public {L}|lgpl){V}3(?: 0)?", "lgpl 3 0", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", f"(?:gnu )?(?:affero general public {L}|agpl){V}3(?: 0)?", "agpl 3 0", "gnu org licenses agpl 3 0"),
    ("gfdl-1.3", f"(?:gnu )?free documentation {L}{V}1 3", "gfdl 1 3", "gnu org licenses fdl 1 3"),
    ("bsd-2-clause", f"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: {L})?", "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", f"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: {L})?", "bsd 3 clause", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", f"(?:original bsd|bsd 4 clause|4 clause bsd)(?: {L})?", "bsd 4 clause", "spdx org licenses bsd 4 clause"),
    ("0bsd", f"(?:zero clause bsd|bsd zero clause|0bsd)(?: {L})?", "0bsd", "opensource org licenses 0bsd"),
    ("isc", f"isc {L}", "isc", "opensource org licenses isc"),
    ("mpl-1.1", f"(?:mozilla public {L}|mpl){V}1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    ("mpl-2.0", f"(?:mozilla public {L}|mpl){V}2(?: 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    ("epl-1.0", f"(?:eclipse public {L}|epl){V}1(?: 0)?", "epl 1 0", "eclipse org legal epl v10"),
    ("epl-2.0", f"(?:eclipse public {L}|epl){V}2(?: 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    ("edl-1.0", f"eclipse distribution {L}{V}1(?: 0)?", "edl 1 0", "eclipse org org documents edl v10"),
    ("cddl-1.0", f"(?:common development and distribution {L}|cddl){V}1(?: 0)?", "cddl 1 0", "opensource org licenses cddl 1 0"),
    ("cddl-1.1", f"(?:common development and distribution {L}|cddl){V}1 1", "cddl 1 1", "glassfish java net public cddl gpl 1 1"),
    ("cpl-1.0", f"common public {L}{V}1(?: 0)?", "cpl 1 0", "opensource org licenses cpl1 0"),
    ("bsl-1.0", f"boost software {L}(?:{V}1(?: 0)?)?", "bsl 1 0", "boost org license 1 0"),
    ("busl-1.1", f"business source {L}(?:{V}1 1)?", "busl 1 1", "mariadb com bsl11"),
    ("sspl-1.0", f"server side public {L}(?:{V}1(?: 0)?)?", "sspl 1 0", "mongodb com licensing server side public license"),
    ("elastic-2.0", f"elastic {L}{V}2(?: 0)?", "elastic 2 0", "elastic co licensing elastic license"),
    ("artistic-1.0", f"artistic {L}{V}1(?: 0)?", "artistic 1 0", "opensource org licenses artistic 1 0"),
    ("artistic-2.0", f"artistic {L}{V}2(?: 0)?", "artistic 2 0", "opensource org licenses artistic 2 0"),
    ("unlicense", f"(?:the )?unlicense(?: {L})?", "unlicense", "unlicense org"),
    ("wtfpl", f"(?:wtfpl|do what the f[a-z]* you want to public {L})", "wtfpl", "wtfpl net"),
    ("zlib", f"zlib(?: libpng)? {L}", "zlib", "opensource org licenses zlib"),
    ("libpng-2.0", f"(?:png reference library|libpng) {L}{V}2(?: 0)?", "libpng 2 0", "libpng org pub png src libpng license"),
    ("openssl", f"openssl(?: project)? {L}", "openssl", "openssl org source license"),
    ("python-2.0", f"(?:python(?: software foundation)?|psf) {L}(?:{V}2(?: 0)?)?", "python 2 0", "docs python org 3 license"),
    ("php-3.01", f"php {L}(?:{V}3 01)?", "php 3 01", "php net license 3 01"),
    ("ruby", f"ruby {L}", "ruby", "ruby lang org en about license"),
    ("vim", f"vim {L}", "vim", "vimhelp org uganda"),
    ("postgresql", f"postgresql {L}", "postgresql", "opensource org licenses postgresql"),
    ("ncsa", f"(?:university of illinois ncsa|ncsa)(?: open source)? {L}", "ncsa", "opensource org licenses ncsa"),
    ("ecl-2.0", f"educational community {L}{V}2(?: 0)?", "ecl 2 0", "opensource org licenses ecl 2 0"),
    ("eupl-1.1", f"(?:european union public {L}|eupl){V}1 1", "eupl 1 1", "joinup ec europa eu eupl 1 1"),
    ("eupl-1.2", f"(?:european union public {L}|eupl){V}1 2", "eupl 1 2", "joinup ec europa eu eupl 1 2"),
    ("cecill-2.1", f"cecill(?: free software)?(?: {L})?{V}2 1", "cecill 2 1", "cecill info licences licence cecill v2 1"),
    ("osl-3.0", f"open software {L}{V}3(?: 0)?", "osl 3 0", "opensource org licenses osl 3 0"),
    ("afl-3.0", f"academic free {L}{V}3(?: 0)?", "afl 3 0", "opensource org licenses afl 3 0"),
    ("ms-pl", f"microsoft public {L}", "ms pl", "opensource org licenses ms pl"),
    ("ms-rl", f"microsoft reciprocal {L}", "ms rl", "opensource org licenses ms rl"),
    ("upl-1.0", f"universal permissive {L}(?:{V}1(?: 0)?)?", "upl 1 0", "oss oracle com licenses upl"),
    ("ofl-1.1", f"(?:sil )?open font {L}(?:{V}1 1)?", "ofl 1 1", "scripts sil org ofl"),
    ("odbl-1.0", f"open(?: data commons)?(?: open)? database {L}(?:{V}1(?: 0)?)?", "odbl 1 0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", f"open data commons attribution {L}", "odc by 1 0", "opendatacommons org licenses by"),
    ("cc0-1.0", f"(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?(?: public domain dedication)", "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
    *((f"cc-{short}-{v[0]}.{v[2]}", f"(?:creative commons|cc) (?:{name}|{short.replace('-', ' ')})(?: {v[0]} {v[2]})(?: international| unported| generic)?(?: {L})?",
       f"cc {short.replace('-', ' ')} {v}", f"creativecommons org licenses {short.replace('-', ' ')} {v}")
      for v in ("2 0", "2 5", "3 0", "4 0")
      for short, name in (("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nd", "attribution no ?deriv[a-z]*"),
                          ("by-nc", "attribution non ?commercial"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
                          ("by-nc-nd", "attribution non ?commercial no ?deriv[a-z]*"))),
    ("public-domain", "(?:released|dedicated|placed) (?:in|in to|into|to) the public domain", "public domain", "creativecommons org publicdomain mark 1 0"),
    ("proprietary", "copyright (?:c )?(?:[^ ]+ ){0,8}all rights reserved", "proprietary", "all rights reserved copyright"),
]
GRANT = ("(?:licensed|released|distributed|published|provided|available|covered|redistribute[a-z]*|use[a-z]*) (?:it |this [a-z]+ )?"
         "(?:under|by|subject to)(?: the)?(?: terms(?: and conditions)? of)?(?: the)?(?: either)? ")


class Rule(NamedTuple):
    label: str
    rank: int
    score: float
    pattern: re.Pattern


#: Stands for a part of a pattern that has no fixed text.
GAP = "\n"
#: A group, a choice of letters or an optional space.
CHOICE = re.compile(r"\(\?:([^()]*)\)(\?|\{[0-9,]+\})?|\[([a-z]+)\]| \?")


def forms(pattern: str) -> list[str]:
    """All texts that a pattern of this module matches, with a ``GAP`` for each repeated part."""
    waiting, out = [re.sub(r"\[[^]]*\][*+]", GAP, pattern)], []
    while waiting:
        form = waiting.pop()
        choice = CHOICE.search(form)
        if choice is None:
            out.append(form)
            continue
        group, repeated, letters = choice.groups()
        parts = list(letters) if letters else ["", " "] if group is None else group.split("|")
        if repeated:
            parts = [*parts, ""] if repeated == "?" else [GAP]
        waiting += [form[:choice.start()] + part + form[choice.end():] for part in parts]
    return out


def phrases(pattern: str) -> list[str]:
    """Phrases of which every match of ``pattern`` between two spaces has at least one."""
    out: list[str] = []
    for phrase in sorted({max(form.split(GAP), key=len) for form in forms(f" {pattern} ")}, key=len):
        if not any(shorter in phrase for shorter in out):
            out.append(phrase)
    return out


@cache
def rules() -> tuple[list[Rule], dict[str, set[int]]]:
    """All rules, and which of them each phrase admits."""
    made: list[Rule] = []
    admits: dict[str, set[int]] = {}
    for label, name, tag, address in SIGNATURES:
        # A grant can be worded in many ways, so what it names admits it.
        named = f"(?:{name}|{tag})"
        identifier = f"spdx license identifier {tag}(?: only| or later)?"
        for rank, score, pattern, certain in ((4, 1.0, identifier, identifier), (3, 0.95, GRANT + named, named),
                                              (2, 0.9, address, address), (1, 0.8, name, name)):
            for phrase in phrases(certain):
                admits.setdefault(phrase, set()).add(len(made))
            made.append(Rule(label, rank, score, re.compile(f"(?<= ){pattern}(?= )")))
    return made, admits


class Scanner:
    def __init__(self):
        self.rules, admits = rules()
        self.phrases = ahocorasick.Automaton()
        for phrase, admitted in admits.items():
            self.phrases.add_word(phrase, frozenset(admitted))
        self.phrases.make_automaton()

    def detections(self, line: str) -> list[tuple[str, float, int, int]]:
        """``(label, score, start, end)`` of what remains after suppression, in text order."""
        admitted = set().union(*{found for _, found in self.phrases.iter(line)})
        found = [(m.start(), -m.end(), -rule.rank, rule.label, rule.score)
                 for rule in (self.rules[i] for i in admitted) for m in rule.pattern.finditer(line)]
        out: list[tuple[str, float, int, int]] = []
        reach = dict.fromkeys({d[2] for d in found}, 0)
        # In this order, whatever contains a detection comes before it, so the furthest end of each rank decides.
        for start, end, rank, label, score in sorted(found):
            if all(r > rank or furthest < -end for r, furthest in reach.items()):
                out.append((label, score, start, -end))
            reach[rank] = max(reach[rank], -end)
        return out


def word_numbers(line: str, places: list[int]) -> list[int]:
    """The number of spaces before each of the rising ``places``."""
    out, count, read = [], 0, 0
    for at in places:
        count += line.count(" ", read, at)
        read = at
        out.append(count)
    return out


def base_places(line: str) -> list[tuple[int, str]]:
    """First word and label of every place of a base phrase."""
    out = []
    for phrase, label in BASE.items():
        places = [m.start() for m in re.finditer(f"(?= {phrase} )", line)]
        out += [(word, label) for word in word_numbers(line, places)]
    return out


def licence_notices(text: Column) -> Column:
    """Licence labels of a text column, with the places of the base phrases and all detections.

    ``detections`` lists label, score, first word and number of words.  A null text counts as empty;
    a text without notices has empty label strings and the score 0.
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
                  "score double, detections array<struct<label:string,score:double,word:int,words:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for texts in batches:
            rows = []
            for text in texts:
                line = spaced(text)
                base = base_places(line)
                found = scanner.detections(line)
                words = word_numbers(line, [d[2] for d in found])
                starts = [at for at, _ in base]
                labels = {label for _, label in base}
                rows.append((max(0, line.count(" ") - 1), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(labels)), ",".join(sorted(labels | {d[0] for d in found})),
                             max([1.0 if base else 0.0, *(d[1] for d in found)]),
                             [{"label": d[0], "score": d[1], "word": word - 1,
                               "words": line.count(" ", d[2], d[3]) + 1} for word, d in zip(words, found)]))
            frame = pd.DataFrame(rows, index=texts.index, columns=[
                "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan.asNondeterministic()(text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places and labels of the base phrases, labels of all licence notices, and a score."""
    return (table(spark, data_dir, "documents").select("doc_id", licence_notices(F.col("text")).alias("n"))
            .select("doc_id", "n.*"))
