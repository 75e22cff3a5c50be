"""Brute-force reference implementations of the corpus operators."""

import hashlib
import itertools
import math
import re
import string
from collections import Counter, defaultdict

WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def sha256(data: bytes):
    return hashlib.sha256(data).hexdigest()


def url_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(_LOWER), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith("." + domain))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def quality_counts(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def shingles(text, width):
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def near_duplicates(rows, width, threshold_percent):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * min(len(shingles_a), len(shingles_b)) >= threshold_percent * max(
            len(shingles_a), len(shingles_b)
        ):
            intersection_size = len(shingles_a & shingles_b)
            if 100 * intersection_size >= threshold_percent * (
                len(shingles_a) + len(shingles_b) - intersection_size
            ):
                components |= dict.fromkeys(
                    merged := components[id_a] | components[id_b], merged
                )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": min(components[doc_id]),
            "kept": doc_id == min(components[doc_id]),
        }
        for doc_id, doc_shingles in shingle_sets
    ]


def remove_repeated_lines(rows, min_chars, min_docs, select_retained_id):
    def normalize(line):
        return line.strip(WHITESPACE).translate(_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    retained_id_by_line = {
        line: select_retained_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or retained_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained_lines),
        }


def repeated_passages(rows, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "kept_bytes": kept_bytes,
            "removed": [match.span() for match in re.finditer(b"x+", removal_mask)],
        }


def brute_force_top_k(rows, is_query, k):
    quantized_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and abs(x) < 1e7 for x in vector)
    ]
    candidates_by_query = defaultdict(list)
    for query_id, query in {row for row in quantized_rows if is_query(row[0])}:
        candidates_by_query[query_id] += [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        ]
    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -negated_score}
        for query_id, candidates in candidates_by_query.items()
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]
