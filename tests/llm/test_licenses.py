import random

from cellarml.llm.licenses import TEMPLATES, Scanner, aligned, scan_licenses


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b, 1):
            row.append(before[j - 1] + 1 if x == y else max(before[j], row[-1]))
    return row[-1]


def test_alignments_are_ordered_matches_close_to_the_longest():
    rng = random.Random(5)
    for _ in range(200):
        template = [rng.randrange(60) for _ in range(40)]
        text = [w for w in template if rng.random() < 0.9]
        text.insert(rng.randrange(len(text)), 99)
        pairs = aligned(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(pairs) >= 0.75 * longest_common(text, template)


def test_every_template_is_found_and_told_apart():
    scanner = Scanner(TEMPLATES)
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert [f["license"] for f in scanner.find(f"Some words before. {text.upper()} Some words after.")] == [name]


def test_names_and_versions_tell_similar_notices_apart():
    scanner = Scanner(TEMPLATES)
    for text, names in {
            "Released under the BSD License.": ["BSD"], "Released under the Cellar License.": [],
            "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
            "This work is licensed under the GNU General Public License version 3.0.": ["GPL-3.0"],
            "This work is licensed under the GNU General Public License, version 7. 3 more words": [],
            "This work is licensed under the GNU Lesser General Public License version 3.": ["LGPL-3.0"],
            "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"], "Licensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND-3.0"],
            "Licensed under CC BY 9.0.": [], "Released under the MIT License. See also the Apache License": ["MIT"]}.items():
        assert [f["license"] for f in scanner.find(f"Some words before. {text}")] == names, text


def test_documents(spark, odd_docs, no_docs):
    mit = TEMPLATES["MIT"][1]
    rows = [(1, "intro " * 50_000 + mit.replace("free of charge", "gratis")), (2, mit[:200]), (3, "Permission is granted to enter the cellar."),
            (4, f"{TEMPLATES['MIT'][0]} and later {TEMPLATES['Apache-2.0'][0]}"), (5, None), (6, "")]
    found = {(r.doc_id, r.license): r.coverage for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "MIT"), (4, "MIT"), (4, "Apache-2.0")}
    assert 0.9 < found[1, "MIT"] < 1 and found[4, "MIT"] == 1
    assert scan_licenses(odd_docs).count() == scan_licenses(no_docs).count() == 0
