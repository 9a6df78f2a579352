"""Python reference implementations for results that SQL cannot express, written for clarity rather than speed."""

from __future__ import annotations

import math
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np

from tests.support import Row


def is_usable(vector: list[float] | None, width: int = 384) -> bool:
    is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
    return bool(is_finite and len(vector) == width and any(vector))


def normalize_vector(vector: list[float] | np.ndarray) -> np.ndarray:
    return np.asarray(vector, float) / np.linalg.norm(vector)


def distance(left: list[float] | np.ndarray, right: list[float] | np.ndarray) -> float:
    return round(
        max(1 - float(normalize_vector(left) @ normalize_vector(right)), 0), 12
    )


def rank_by_distance(
    vector: list[float], corpus: list[Row], width: int = 384
) -> list[tuple[float, str]]:
    """Return (minimum cosine distance to ``vector``, id) for each id with a valid embedding, nearest first."""
    min_distances: dict[str, float] = {}
    for row in corpus:
        if is_usable(row["embedding"], width):
            min_distances[row["id"]] = min(
                distance(vector, row["embedding"]),
                min_distances.get(row["id"], math.inf),
            )
    return sorted(
        (min_distance, row_id) for row_id, min_distance in min_distances.items()
    )


def get_usable_vectors(rows: list[Row], key: str = "id") -> dict[object, np.ndarray]:
    return {
        row[key]: normalize_vector(row["embedding"])
        for row in rows
        if is_usable(row["embedding"])
    }


def filter_valid_questions(questions: list[Row]) -> list[Row]:
    return [
        q
        for q in questions
        if (q["question"] or "").strip() and is_usable(q["embedding"])
    ]


def windows(text: str | None, size: int = 800, overlap: int = 100) -> dict[int, str]:
    """Split text into overlapping chunks and return the non-blank ones, keyed by chunk index."""
    step = size - overlap
    count = 1 + max(0, math.ceil((len(text or "") - size) / step))
    chunks = ((text or "")[index * step :][:size].strip() for index in range(count))
    return {index: chunk for index, chunk in enumerate(chunks) if chunk}


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [("root", [])]
        self.first: dict[str, list] = {}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        children: list = []
        is_ad = "ad" in (dict(attrs).get("class") or "").split()
        self._space(tag)
        if not is_ad and tag not in (
            "script",
            "style",
            "nav",
            "header",
            "footer",
            "aside",
        ):
            self.path[-1][1].append(children)
        self.first.setdefault(tag, children)
        if tag not in ("br", "hr", "img", "link", "meta"):
            self.path.append((tag, children))

    def handle_endtag(self, tag: str) -> None:
        if any(name == tag for name, _ in self.path):
            while self.path.pop()[0] != tag:
                pass
        self._space(tag)

    def handle_data(self, data: str) -> None:
        self.path[-1][1].append(data)

    def _space(self, tag: str) -> None:
        if tag not in ("a", "b", "i", "em", "strong", "span"):
            self.handle_data(" ")


def extract_page_text(html: str) -> str:
    """Extract the main text of a well-formed HTML page using the standard library's parser."""

    def get_text(node: str | list) -> str:
        return node if isinstance(node, str) else "".join(map(get_text, node))

    tree = _HtmlTreeBuilder()
    tree.feed(html)
    tree.close()
    return " ".join(
        get_text(tree.first.get("article", tree.first.get("body", []))).split()
    )


def extract_page_texts(pages: list[Row]) -> dict[int, str]:
    fetched_pages = [
        page for page in pages if (page["http_status"] or 400) < 400 and page["html"]
    ]
    texts = {
        page["fetch_id"]: extract_page_text(page["html"]) for page in fetched_pages
    }
    return {fetch_id: text for fetch_id, text in texts.items() if text}


def compute_new_chunks(
    news: list[Row], pages: list[Row], existing_chunks: list[Row]
) -> list[Row]:
    """Chunk the articles' pages in fetch order and return the chunks whose ids are not already stored."""
    articles_by_url = defaultdict(list)
    for article in news:
        if article["article_url"]:
            articles_by_url[article["article_url"]].append(article)
    texts = extract_page_texts(pages)
    seen_ids = {chunk["id"] for chunk in existing_chunks}
    new_chunks = []
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"])):
        for index, text in windows(texts.get(page["fetch_id"])).items():
            for article in articles_by_url[page["url"]]:
                chunk_id = f"{article['id']}_{index}"
                if chunk_id not in seen_ids:
                    seen_ids.add(chunk_id)
                    key_fields = {
                        "id": chunk_id,
                        "article_id": article["id"],
                        "ticker": article["ticker"],
                    }
                    chunk_fields = {
                        "chunk_index": index,
                        "chunk_text": text,
                        "fetch_id": page["fetch_id"],
                    }
                    new_chunks.append(key_fields | chunk_fields)
    return new_chunks


def headline(article: Row) -> str:
    return f"{article['title']}. {article['description'] or ''}".strip(" ")


def apply_watchlist_edits(
    watchlist: dict[tuple, tuple], edits: list[Row]
) -> dict[tuple, tuple]:
    """Apply edits in request order and return the updated mapping of (symbol, email) to (price, timestamp)."""
    entries = dict(watchlist)
    for edit in sorted(
        edits, key=lambda edit: (edit["requested_at"], edit["request_id"])
    ):
        key = edit["symbol"], edit["email"]
        if edit["action"] == "delete":
            entries.pop(key, None)
        elif edit["action"] == "overwrite" or key not in entries:
            entries[key] = edit["latest_price"], edit["requested_at"]
    return entries
