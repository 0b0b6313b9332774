"""Clean, index and search a film catalogue with Apache Spark."""

from facetrank.dataset.build import build_dataset
from facetrank.dataset.queries import answer_requests, list_candidates, search_movies
from facetrank.dataset.store import Dataset
from facetrank.search.scoring import Weights

__all__ = [
    "Dataset",
    "Weights",
    "answer_requests",
    "build_dataset",
    "list_candidates",
    "search_movies",
]
