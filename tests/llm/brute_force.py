"""Brute-force reference implementations of the operators. Input rows are (id, text) tuples."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import regex
from xxhash import xxh64_intdigest

from tests.llm.corpus import by_id


def exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=by_id)
        yield from (
            (i, ids[0], len(ids), n == 0, sha256(text.encode()).hexdigest())
            for n, i in enumerate(ids)
        )


def fingerprint(text, shingle_size=4):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * bits[bit_index::64].count("1") > len(shingles)))
            for bit_index in range(64)
        ),
        2,
    )


def components(nodes, is_adjacent):
    """Yield the connected components of the graph defined by ``is_adjacent``."""
    unvisited = set(nodes)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {other for other in unvisited if is_adjacent(member, other)}
            unvisited -= neighbors
            members += neighbors
        yield frozenset(members)


def near_duplicates(rows, shingle_size=4, max_distance=4):
    fingerprints = [fingerprint(text, shingle_size) for _, text in rows]
    for members in components(
        range(len(rows)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    ):
        min_id = min((rows[n][0] for n in members), key=by_id)
        yield from ((rows[n][0], fingerprints[n], min_id) for n in members)


def find_repeated_spans(texts, length):
    """For each text, yield the maximal (start, stop) byte spans covered by ``length``-byte windows that repeat."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        spans = []
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        yield spans


def split_around_spans(text, spans):
    """Return the byte segments of a text that lie outside the given spans."""
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def top_matches(rows, queries, k, k1=1.2, b=0.75):
    def count_terms(text):
        return Counter(
            regex.findall(r"[\pL\pM\pN]+", "".join(c.lower()[0] for c in text or ""))
        )

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_frequencies = Counter(term for _, counts in docs for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in docs) / len(docs)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_frequencies.items()
    }
    length_norms = [
        k1 * (1 - b + b * counts.total() / avg_doc_length) for _, counts in docs
    ]
    for query_id, text in queries:
        query_counts, scored_docs = count_terms(text), []
        for (doc_id, counts), length_norm in zip(docs, length_norms):
            if shared_terms := query_counts.keys() & counts.keys():
                term_scores = (
                    query_counts[t]
                    * idf[t]
                    * counts[t]
                    * (k1 + 1)
                    / (counts[t] + length_norm)
                    for t in shared_terms
                )
                scored_docs.append((doc_id, math.fsum(term_scores)))
        scored_docs.sort(key=lambda match: (-round(match[1], 9), by_id(match[0])))
        yield from (
            (query_id, rank, *match) for rank, match in enumerate(scored_docs[:k], 1)
        )


def packed(lengths, capacity):
    """Pack pieces one at a time by best fit and return each sequence as a list of piece lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_sequences := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences
