"""Registry of the published hospital datasets the pipeline lands."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A registered dataset: its name in the pipeline, the publisher's
    dataset id and the name of its landed copy."""

    name: str
    dataset_id: str
    landed_name: str


# Registered datasets, in landing order; ids are the publisher's catalog ids.
DATASETS = (
    Dataset("hospital_general_info", "xubh-q36u", "hospital_general_info"),
    Dataset("readmissions", "9n3s-kdb3", "readmissions"),
    Dataset("timely_effective_care", "yv7e-xc69", "timely_effective_care"),
    Dataset("medicare_spending", "rrqw-56er", "medicare_spending"),
    Dataset("complications_deaths", "ynj2-r877", "complications_deaths"),
)

BY_NAME = {d.name: d for d in DATASETS}

# Largest number of records the paged interface returns per page.
API_PAGE_SIZE = 500


def dataset(name: str) -> Dataset:
    """The registered dataset called ``name``; ``KeyError`` if unknown."""
    return BY_NAME[name]
