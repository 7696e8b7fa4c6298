"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""

from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser

import numpy as np
import regex


class _TreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = {"tag": "", "attributes": {}, "children": []}
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.path[-1]["children"].append(
            {"tag": tag, "attributes": dict(attrs), "children": []}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(self.path[-1]["children"][-1])

    def handle_endtag(self, tag):
        matching_depths = [
            depth for depth, node in enumerate(self.path) if node["tag"] == tag
        ]
        del self.path[max(matching_depths, default=len(self.path)) :]

    def handle_data(self, data):
        self.path[-1]["children"].append(data)


def _iter_descendants(node, css_class=None):
    for child in node["children"]:
        if isinstance(child, dict):
            if (
                css_class is None
                or css_class in child["attributes"].get("class", "").split()
            ):
                yield child
            yield from _iter_descendants(child, css_class)


def _text(node):
    return (
        node.strip() if isinstance(node, str) else "".join(map(_text, node["children"]))
    )


def extract_cards(pages):
    """Extract product cards in page and card order by parsing each page into a full element tree."""
    return [
        {
            **{
                column: page[column]
                for column in ("page_id", "manufacturer", "sku_prefix")
            },
            "card_no": card_no,
            "sku_raw": card["attributes"].get("data-sku", "").strip(),
            "card_name": next(
                map(_text, _iter_descendants(card, "product-name")), None
            ),
            "description": next(
                map(_text, _iter_descendants(card, "product-desc")), None
            ),
            "specs": [
                _text(item)
                for item in {
                    id(n): n
                    for specs in _iter_descendants(card, "specs")
                    for n in _iter_descendants(specs)
                }.values()
                if item["tag"] == "li"
            ],
        }
        for page in sorted(pages, key=lambda page: page["page_id"])
        for card_no, card in enumerate(
            _iter_descendants(_TreeParser(page["html"] or "").root, "product-card"), 1
        )
    ]


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    if not a or not b or a == b:
        return True
    if a[0] == b[0]:
        return is_within_edit_distance(a[1:], b[1:], max_edits)
    return max_edits > 0 and any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def find_one_edit_matches(text, candidates):
    """Return the candidates that are exactly one edit from ``text``."""
    return [
        candidate
        for candidate in candidates
        if candidate != text and is_within_edit_distance(text, candidate, 1)
    ]


def group_records(records, key):
    """Group records by the ``key`` column, preserving their order."""
    groups = defaultdict(list)
    for record in records:
        groups[record[key]].append(record)
    return groups


def matched_cards(pages, products, redirects=()):
    """Return cards with ``candidates``, ``sku``, ``method`` and ``n_candidates``; ``redirects`` maps merged SKUs."""
    names_by_sku = {product["sku"]: product["name"] for product in products}

    @cache
    def match_sku(raw_sku, prefix):
        if raw_sku in names_by_sku:
            return {
                "method": "exact",
                "sku": raw_sku,
                "candidates": [],
                "n_candidates": None,
            }
        if raw_sku in redirects:
            return {
                "method": "redirected",
                "sku": redirects[raw_sku],
                "candidates": [],
                "n_candidates": None,
            }
        candidates = find_one_edit_matches(
            raw_sku,
            (
                sku
                for sku in names_by_sku
                if raw_sku and prefix is not None and sku.startswith(prefix)
            ),
        )
        result = (
            {"method": "fuzzy", "sku": candidates[0]}
            if len(candidates) == 1
            else {"method": "no_match", "sku": None}
        )
        return {**result, "candidates": candidates, "n_candidates": len(candidates)}

    cards = [
        card | match_sku(card["sku_raw"], card["sku_prefix"])
        for card in extract_cards(pages)
    ]
    return [card | {"catalog_name": names_by_sku.get(card["sku"])} for card in cards]


def expected_harvest(cards, products):
    """Return the catalog enriched with matched cards. Updated rows have ``n_cards``; new rows have ``page_id``."""
    cards_by_sku = group_records(cards, "sku")
    result = []
    for product in products:
        if product_cards := cards_by_sku.get(product["sku"]):
            suffix = {
                "exact": "",
                "fuzzy": " (fuzzy(edit_distance<=1))",
                "redirected": " (folded)",
            }[product_cards[-1]["method"]]
            texts = [
                product["search_text"],
                *(card["description"] or "" for card in product_cards),
            ]
            product = product | {
                "description": product_cards[-1]["description"],
                "specs": product_cards[-1]["specs"],
                "description_source": f"harvester:{product_cards[-1]['sku_raw']}{suffix}",
                "search_text": None if None in texts else " | ".join(texts),
                "n_cards": len(product_cards),
            }
        result.append(product)
    for sku, card in {
        card["sku_raw"]: card
        for card in cards_by_sku[None]
        if card["sku_raw"] and card["card_name"]
    }.items():
        result.append(
            dict.fromkeys(products[0])
            | card
            | {
                "sku": sku,
                "name": card["card_name"],
                "price_missing": True,
                "category_imputed": False,
            }
            | {"description_source": f"harvester:{sku} (unmatched)"}
            | {
                "search_text": " | ".join(
                    filter(None, [card["card_name"], card["description"]])
                )
            }
        )
    return result


def expected_catalog(cards, products):
    """Project ``expected_harvest`` onto the catalog columns. New products get a note and come last, in card order."""
    result = expected_harvest(cards, products)
    max_row_no = max(product["row_no"] for product in products)
    new_products = sorted(
        result[len(products) :],
        key=lambda product: (product["page_id"], product["card_no"]),
    )
    result[len(products) :] = [
        p | {"note": "from a page", "row_no": max_row_no + i}
        for i, p in enumerate(new_products, 1)
    ]
    return [{column: product[column] for column in products[0]} for product in result]


def components(nodes, edges):
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def tokenize(text):
    """Split text into the tokens used by the similarity models."""
    tokens = regex.findall(r"[\p{L}\p{N}_-]+", (text or "").lower())
    return [token.strip("-") for token in tokens if token.strip("-")]


def count_terms(text):
    """Count the unigrams and bigrams in a text."""
    tokens = tokenize(text)
    return Counter(tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])])


def normalize_rows(matrix):
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 1e-12, norms, np.inf)


def get_valid_vectors(records):
    """Return the SKUs that have a valid embedding, and their L2-normalized embeddings."""
    embeddings = {
        r["sku"]: np.array(r["embedding"], float)
        for r in records
        if len(r["embedding"] or []) == 64
    }
    embeddings = {
        sku: vector
        for sku, vector in embeddings.items()
        if np.isfinite(vector).all() and vector.any()
    }
    return list(embeddings), normalize_rows(np.array(list(embeddings.values())))


class ExactLatentModel:
    """Latent semantic analysis using an exact SVD of the dense TF-IDF matrix."""

    def __init__(self, texts):
        doc_frequencies = Counter(term for text in texts for term in count_terms(text))
        self.column = {term: i for i, term in enumerate(doc_frequencies)}
        self.idf = (
            np.log((1 + len(texts)) / (1 + np.array(list(doc_frequencies.values()))))
            + 1
        )
        matrix = self.weights(texts)
        n_components = max(2, min(64, len(self.column) - 1, len(texts) - 1))
        eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
        top_indices = np.flatnonzero(eigenvalues > 1e-9)[::-1][:n_components]
        self.strengths = np.sqrt(eigenvalues[top_indices])
        self.directions = matrix.T @ eigenvectors[:, top_indices] / self.strengths

    def weights(self, texts):
        matrix = np.zeros((len(texts), len(self.column)))
        for row, text in zip(matrix, texts):
            for term, count in count_terms(text).items():
                if term in self.column:
                    row[self.column[term]] = count
        return normalize_rows(matrix * self.idf)

    def embed(self, texts):
        return self.weights(texts) @ self.directions


def score_products(query, products, similarities):
    """Return ``{sku: score}`` for all products that pass the query's filters, highest score first."""
    query_text = (query["query"] or "").strip().lower()
    scored = [
        (
            (
                1.0
                if product["sku"].lower() == query_text
                else round(0.85 * max(float(similarity), 0), 4)
            ),
            -product["row_no"],
            product["sku"],
        )
        for product, similarity in zip(products, similarities)
        if all(
            not query[key] or query[key].lower() == (product[key] or "").lower()
            for key in ("manufacturer", "category")
        )
    ]
    return {sku: score for score, _, sku in sorted(scored, reverse=True)}
