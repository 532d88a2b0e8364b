"""Exact brute-force reference implementations of the corpus operators, independent of the library."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, combinations, cycle, pairwise
from os.path import commonprefix

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_normalized_words(text: str | None) -> list[str]:
    return split_words(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sliding_windows(items, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    repeated = {
        start + i
        for start, window in enumerate(sliding_windows(words, 8))
        if counts[window] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        scaled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(number - 9 * (number > 9) for number in scaled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return sorted(
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def find_maximal_matches(
    text: str | None, items: list[tuple], window_size: int
) -> list[tuple]:
    """Return the start, length and item id of each match not contained in another match of the same item."""
    matches = []
    doc_words = split_normalized_words(text)
    for item_id, item in set(items):
        item_words, max_end = split_normalized_words(item), 0
        positions = {
            word: [i for i, other in enumerate(item_words) if other == word]
            for word in set(item_words)
        }
        for start, word in enumerate(doc_words):
            suffixes = (item_words[i:] for i in positions.get(word, []))
            length = max(
                (
                    len(commonprefix([doc_words[start : start + len(suffix)], suffix]))
                    for suffix in suffixes
                ),
                default=0,
            )
            if (
                length >= max(min(window_size, len(item_words)), 1)
                and start + length > max_end
            ):
                matches.append((start, length, "" if item_id is None else str(item_id)))
                max_end = start + length
    return sorted(matches)


def find_near_duplicate_groups(documents: list[tuple]) -> list[tuple]:
    doc_tokens = [split_words(lower(text)) for _, text in documents]
    shingle_sets = [
        set(sliding_windows(tokens, min(5, len(tokens)))) if tokens else set()
        for tokens in doc_tokens
    ]
    groups = [{row} for row in range(len(shingle_sets))]
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = (
            len(shingle_sets[i] & shingle_sets[j]) if groups[i] is not groups[j] else 0
        )
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for row in (merged := groups[i] | groups[j]):
                groups[row] = merged
    min_ids = [
        min({documents[row][0] for row in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(documents, shingle_sets, min_ids)
    ]


def remove_repeated_spans(texts: list[str | None], window_size: int) -> list[tuple]:
    """Return the removed spans and the remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if counts[content[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            (
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
                remaining,
            )
        )
    return results


class NgramCounts:
    """N-gram and context counts for a corpus."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.grams = Counter(
            ngram
            for text in texts
            for position in self.positions(text)
            for ngram in position
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.types = sum(len(ngram) == 1 for ngram in self.grams)

    def positions(self, text: str | None) -> list[list[tuple]]:
        """Return the n-grams ending at each token, shortest first."""
        padded = [" start"] * (self.order - 1) + split_words(lower(text)) + [" end"]
        return [
            [window[-n:] for n in range(1, self.order + 1)]
            for window in sliding_windows(padded, self.order)
        ]

    def base(self, text: str | None) -> tuple:
        counts = [self.grams[position[0]] for position in self.positions(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (self.types + 1)))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, score

    def score(self, text: str | None, weights: list) -> float:
        total = 0.0
        for position in self.positions(text):
            probability = 1 / (self.types + 1)
            for ngram, bucket_weights in zip(position, weights):
                if context_count := self.contexts[ngram[:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    probability = (
                        weight * self.grams[ngram] / context_count
                        + (1 - weight) * probability
                    )
            total += math.log10(probability)
        return total


def compute_mixing_targets(sizes: dict[str, int]) -> dict[str, float]:
    """Allocate 150% of the total word count across sources, cycling weights 3, 1, 2 and capping each at 2x its size."""
    weights, targets = dict(zip(sizes, cycle([3, 1, 2]))), {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in weights
            if rate * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped
        }


def match_url_rule(url: str | None) -> tuple:
    """Return the host, the path, and the longest matching default rule and its action, if any."""
    rules = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    rule_parts = {rule: rule.split("/", 1) for rule in rules}
    dotted_host = f".{lower(host)}"
    matches = [
        rule
        for rule, (domain, prefix) in rule_parts.items()
        if dotted_host.endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    rule = max(matches, key=len, default=None)
    return lower(host), path, rule, rules.get(rule)


def align_token_groups(
    texts: list[str | None], byte_level_file: str, sentencepiece_file: str
) -> list[list[tuple]]:
    """Encode each full text with both tokenizers and group the ids between shared token boundaries."""
    a = Tokenizer.from_file(byte_level_file)
    b = SentencePieceProcessor(model_file=sentencepiece_file)
    a.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> list[tuple]:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids
        b_ids = b.encode(text)
        if b"".join(map(get_piece_bytes, b_ids)) != b" " + text.encode():
            return []
        a_ends = dict(
            zip(accumulate(len(a.id_to_token(token_id)) for token_id in a_ids), a_ids)
        )
        b_ends = dict(
            zip(accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids), b_ids)
        )
        return [
            tuple(
                [ends[end] for end in range(start + 1, stop + 1) if end in ends]
                for ends in (a_ends, b_ends)
            )
            for start, stop in pairwise([0, *sorted(a_ends.keys() & b_ends.keys())])
        ]

    return [align_text(text) if text else [] for text in texts]


def compute_link_scores(links_by_row: list[list[tuple]]) -> list[tuple]:
    """Return each row's number of id pairs, how many are the most frequent for their second id, and their total frequency."""
    counts = Counter(link for links in links_by_row for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_row
    ]


def compute_source_divergences(
    documents: list[tuple], min_documents: int = 3, top_terms: int = 200
) -> Iterator[tuple]:
    """Yield ranked chi-squared divergences per source pair and per term from (text, language, source) rows."""
    rows = [
        (split_words(lower(text), r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), a or "", b or "")
        for text, a, b in documents
    ]
    for lang in {row[1] for row in rows}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in rows if doc_lang == lang
        ]
        doc_freq = Counter(term for terms, _ in lang_docs for term in set(terms))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = defaultdict(Counter)
        for terms, source in lang_docs:
            counts[source].update(terms)

        def compute_distribution(term_counts: Counter) -> dict:
            total = sum(term_counts[term] + 1 for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab
            }

        source_dists = {
            source: compute_distribution(term_counts)
            for source, term_counts in counts.items()
        }
        lang_dist = compute_distribution(sum(counts.values(), Counter()))
        for source, p in source_dists.items():
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in source_dists.items()
            }
            terms = {
                t: (p[t] - lang_dist[t]) ** 2 // lang_dist[t]
                for t in vocab
                if counts[source][t] and p[t] > lang_dist[t]
            }
            del pairs[source]
            for part, scores, limit in ("pair", pairs, None), (
                "term",
                terms,
                top_terms,
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )
