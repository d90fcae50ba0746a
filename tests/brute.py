"""Plain-Python versions of the feed's rules, used as brute-force checks."""

from __future__ import annotations

import re
import unicodedata

INVISIBLE = re.compile("[​‌‍﻿]")


def clean_year(y):
    return None if y is None else "".join(c for c in y if "0" <= c <= "9")


def year_int(y):
    c = clean_year(y)
    if not c:
        return None
    v = int(c)
    return v if v < 2**31 else None


def is_valid(title, artist, year, max_year, min_year=1000):
    v = year_int(year)
    return title is not None and artist is not None and v is not None and min_year <= v <= max_year


def norm_name(s):
    s = unicodedata.normalize("NFKC", s).lower()
    s = INVISIBLE.sub("", s)
    return re.sub(r"\s+", " ", s).strip()


def title_form(s):
    s = unicodedata.normalize("NFKC", s).lower()
    s = "".join(c for c in s if c.isalpha() or c.isnumeric() or c.isspace())
    return re.sub(r"\s+", " ", s).strip()


def norm_theme(s):
    if s is None:
        return None
    t = s.replace("​", "").strip().lower()
    return t or None


def within_one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    if len(a) == len(b):
        return a[i + 1:] == b[i + 1:]
    return a[i:] == b[i + 1:]


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        m = min(members)
        for n in members:
            out[n] = (m, len(members))
    return out


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def lines_of(text):
    if text is None:
        return []
    out = []
    for piece in text.split("\n"):
        if piece.endswith("\r"):
            piece = piece[:-1]
        if piece != "":
            out.append(piece)
    return out


def parse_csv(line):
    """Five fields of a CSV line by the feed's rules (quote runs to the next
    lone quote, doubled quotes inside, unclosed quote takes the rest)."""
    fields = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            closed = False
            while i < n:
                c = line[i]
                if c == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    closed = True
                    break
                buf.append(c)
                i += 1
            j = i
            while i < n and line[i] != ",":
                i += 1
            v = "".join(buf) + line[j:i]
            fields.append(v or None)
            if not closed or i >= n:
                break
            i += 1
        else:
            j = i
            while i < n and line[i] != ",":
                i += 1
            fields.append(line[j:i] or None)
            if i >= n:
                break
            i += 1
    return (fields + [None] * 5)[:5]


def csv_structure(line):
    """(field_count, unclosed_quote) of a CSV line."""
    count, i, n = 1, 0, len(line)
    at_start = True
    while i < n:
        c = line[i]
        if at_start and c == '"':
            i += 1
            while True:
                if i >= n:
                    return count, True
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
            at_start = False
            continue
        if c == ",":
            count += 1
            at_start = True
        else:
            at_start = False
        i += 1
    return count, False
