import random
import re
from math import ceil

from offerlens.llm.licenses import PHRASES, TEMPLATES, find_licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def brute_force(text, share):
    found, score = words(text), 0.0
    places, named, quoted = [], set(), set()
    for label, phrase in PHRASES:
        for i in range(len(found)):
            if found[i:i + len(phrase.split())] == phrase.split():
                places.append(i)
                named.add(label)
                score = 1.0
    for label, template, names in TEMPLATES:
        length = ceil(len(words(template)) / share)
        for i in range(max(1, len(found) - length + 1)):
            run = set(found[i:i + length])
            part = len(set(words(template)) & run) / len(set(words(template)))
            if part >= share and set(words(names)) <= run:
                quoted.add(label)
                score = max(score, part)
    return len(found), sorted(places), sorted(named), sorted(quoted), round(score, 9)


def test_every_passage_and_phrase_is_found(spark, rows):
    draw = random.Random(8)
    texts = [None, "", "\n\n", "MIT License", "mit\nLicense", "the general public license mit license", "é license"]
    for _ in range(150):
        lines = []
        for _ in range(draw.randrange(1, 5)):
            line = draw.choice(TEMPLATES)[1].split()
            for _ in range(draw.randrange(5)):
                line[draw.randrange(len(line))] = draw.choice(["of", "the", "license", "été", "x"])
            lines.append(" ".join(draw.sample(line, len(line)) if draw.random() < 0.3 else line))
        texts.append("\n".join(lines))
    found = find_licenses(rows(*texts, score=[0] * len(texts))).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.places, r.named, r.quoted, round(r.score, 9)) == brute_force(texts[r.doc_id], 0.8)


def test_wrapped_notices_and_later_passages(spark, rows):
    texts = ["# Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
             " * Permission is hereby granted, free of\n * charge, to any person\n * obtaining a copy",
             "notice, this list of conditions. Redistributions of source code must retain the above copyright\nnotice, "
             "this list of conditions and the following disclaimer."]
    found = {r.doc_id: (r.quoted, r.score) for r in find_licenses(rows(*texts)).collect()}
    assert found == {0: (["bsd"], 1.0), 1: (["mit"], 1.0), 2: (["bsd"], 1.0)}


def test_other_licences_and_scattered_words_are_not_mit(spark, rows):
    texts = ["Released under the Apache License", "Released under the GNU General Public License",
             "released " + "so " * 20 + "under " + "so " * 20 + "the mit " + "so " * 20 + "license",
             "Released under the MIT License"]
    found = {r.doc_id: "mit" in r.named + r.quoted for r in find_licenses(rows(*texts)).collect()}
    assert found == {0: False, 1: False, 2: False, 3: True}


def test_no_rows(spark, rows):
    assert find_licenses(rows("a").limit(0)).collect() == []
