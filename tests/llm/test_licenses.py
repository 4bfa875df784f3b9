import math
import random
import re
from collections import Counter

from visitlens.llm import licenses


def cosine(text, template):
    idf, unknown, *_ = licenses.template_weights(licenses.TEMPLATES, 0.6)
    x, y = ({t: n * idf.get(t, unknown) for t, n in Counter(licenses._terms(s)).items()} for s in (text, template))
    size = math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
    return sum(v * y.get(t, 0) for t, v in x.items()) / size if size else 0


def best(path, text):
    """The highest cosine over all pieces and templates, and its licence."""
    pieces = (text or "").split("\n") + re.split(r"\n\s*\n", text or "") + [text or ""] * bool(re.search(licenses.LICENSE_FILE, path))
    return max((round(cosine(p, t), 9), name) for p in pieces for name, texts in licenses.TEMPLATES.items() for t in texts)


def test_own_notice_then_nearest_directory(spark):
    """Paths and texts made up for the test."""
    mit, apache = licenses.TEMPLATES["MIT"][0], licenses.TEMPLATES["Apache-2.0"][0]
    files = {
        "LICENSE": f"Some words\n{mit}", "a/x.py": "print()", "a/b/COPYING.txt": apache, "a/b/y.py": None, "a/b/c/d/z.py": "", "a/b/own.py": f"# {mit.upper()}\nx = 1",
        "q/LICENSE": "no known licence under the sun", "q/r.py": "of the under license " + "word " * 30_000, "top.txt": "released under the sun by the license office of MIT in version two",
    }
    table = spark.createDataFrame([(p, t, 1.0) for p, t in files.items()] + [("a/x.py", "print()", 1.0), (None, mit, 1.0)], "path string, text string, score double")
    rows = {r.path: r for r in licenses.scan_licenses(table).collect()}
    assert {p: (r.license, r.origin, r.license_path) for p, r in rows.items()} == {
        "LICENSE": ("MIT", "notice", "LICENSE"), "a/x.py": ("MIT", "directory", "LICENSE"), "a/b/COPYING.txt": ("Apache-2.0", "notice", "a/b/COPYING.txt"),
        "a/b/y.py": ("Apache-2.0", "directory", "a/b/COPYING.txt"), "a/b/c/d/z.py": ("Apache-2.0", "directory", "a/b/COPYING.txt"),
        "a/b/own.py": ("MIT", "notice", "a/b/own.py"), "q/LICENSE": ("MIT", "directory", "LICENSE"), "q/r.py": ("MIT", "directory", "LICENSE"),
        "top.txt": ("MIT", "directory", "LICENSE")}
    for path, r in rows.items():
        if r.origin == "notice":
            assert abs(r.score - best(path, files[path])[0]) < 1e-6
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_licence_files_and_headers_of_every_shape(spark):
    """Texts made up of standard notices, wrapped, commented and cut as they stand in files."""
    def wrapped(text, width, mark=""):
        words = text.split()
        return "\n".join(mark + " ".join(words[i:i + width]) for i in range(0, len(words), width))

    t = licenses.TEMPLATES
    files = {
        "a/LICENSE": "MIT License\n\nCopyright (c) 2020 A. Author\n\n" + wrapped(licenses.MIT_TEXT, 12), "b/COPYING": " " * 20 + "GNU GENERAL PUBLIC LICENSE\n" + " " * 20 + "Version 3, 29 June 2007\n\nbody",
        "c/x.py": wrapped(t["Apache-2.0"][2], 9, "# ") + "\n\nimport os", "d/x.c": "/*\n" + wrapped(t["GPL-3.0"][2], 10, " * ") + "\n */", "e/data.txt": "Some prose.\nLicensed under CC BY-NC 4.0.",
        "f/LICENSE.txt": "                Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS",
        "g/LICENSE": "Copyright 2021 B. Author\n\n" + wrapped(licenses.BSD_TEXT, 11), "h/x.txt": "we license nothing and the public of the general is free"}
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "b/COPYING": "GPL-3.0", "c/x.py": "Apache-2.0", "d/x.c": "GPL-3.0", "e/data.txt": "CC-BY-NC-4.0", "f/LICENSE.txt": "Apache-2.0",
                   "g/LICENSE": "BSD-3-Clause", "h/x.txt": None}


def test_inheritance_equals_a_walk_up_the_tree(spark):
    rng = random.Random(6)
    notices = {n: texts[0] for n, texts in licenses.TEMPLATES.items()}
    files = {}
    for _ in range(400):
        folder = "/".join(rng.choice("abc") for _ in range(rng.randrange(6)))
        name = rng.choice(["LICENSE", "COPYING.md", "notice", "x.py", "y.py", "z"])
        files[f"{folder}/{name}".lstrip("/")] = notices[rng.choice(sorted(notices))] if rng.random() < 0.15 else "nothing"
    own = {p: best(p, t)[1] for p, t in files.items() if t != "nothing"}

    def inherited(path):
        folder = path
        while "/" in folder or folder:
            folder = folder.rpartition("/")[0]
            here = sorted(p for p in own if p.rpartition("/")[0] == folder and re.search(licenses.LICENSE_FILE, p))
            if here:
                return here[0]
        return None

    for r in licenses.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect():
        source = r.path if r.path in own else inherited(r.path)
        assert (r.license_path, r.license) == (source, own.get(source))
