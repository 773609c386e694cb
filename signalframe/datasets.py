"""Beat record layout, supported dataset definitions and shared job defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

SIGNAL_LENGTH = 187
SAMPLE_RATE_HZ = 125
MAX_LABEL = 4
FEATURE_PREFIX = "feat_c"
FEATURE_COLUMNS = tuple(f"{FEATURE_PREFIX}{index}" for index in range(SIGNAL_LENGTH))

# Input representations of a beat: the raw signal or its spectrogram image.
VIEWS = ("raw", "spec")
SPLITS = ("train", "test")

SEED = 42
BATCH_SIZE = 16
HOLDOUT_RATIO = 0.2


class Table(NamedTuple):
    """Identifier of a prepared table. The ``reduced`` variant caps the number of rows per class."""

    dataset: str
    split: str
    variant: str = "full"


@dataclass(frozen=True)
class Dataset:
    """A dataset's classes and source files.

    ``classes`` maps class codes to names, in label order. ``sources`` maps each source name (the file
    name up to its first dot) to the split those files contain, or to None if their lines are pooled
    and then split randomly.
    """

    name: str
    classes: Mapping[str, str]
    sources: Mapping[str, str | None]
    variants: tuple[str, ...] = ("full",)

    @property
    def n_classes(self) -> int:
        """The number of classes. Labels are zero-based."""
        return len(self.classes)

    @property
    def tables(self) -> list[Table]:
        """The tables written when this dataset is prepared."""
        return [
            Table(self.name, split, variant)
            for split in SPLITS
            for variant in self.variants
        ]


# Beat classes and source file names of the two public ECG datasets.
MITBIH = Dataset(
    name="mitbih",
    classes={
        "N": "Normal",
        "S": "Supraventricular beats",
        "V": "Ventricular beats",
        "F": "Fusion beats",
        "Q": "Unclassified beats",
    },
    sources={"mitbih_train": "train", "mitbih_test": "test"},
    variants=("full", "reduced"),
)
PTBDB = Dataset(
    name="ptbdb",
    classes={"N": "Normal", "A": "Abnormal"},
    sources={"ptbdb_normal": None, "ptbdb_abnormal": None},
)
DATASETS = (MITBIH, PTBDB)
DATASET_NAMES = tuple(dataset.name for dataset in DATASETS)
REDUCIBLE_DATASET_NAMES = tuple(
    dataset.name for dataset in DATASETS if "reduced" in dataset.variants
)


def override_dataset_sources(
    overrides: Mapping[str, Mapping[str, str | None]],
) -> list[Dataset]:
    """Return all datasets, replacing the ``sources`` of those named in ``overrides``."""
    validate_names("dataset", overrides, DATASET_NAMES)
    validate_names(
        "split",
        {split for sources in overrides.values() for split in sources.values()}
        - {None},
        SPLITS,
    )
    return [
        replace(dataset, sources=overrides.get(dataset.name, dataset.sources))
        for dataset in DATASETS
    ]


def validate_names(kind: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    """Raise ``ValueError`` if any name is not in ``allowed``. ``kind`` labels the names in the error message."""
    allowed = list(allowed)
    unknown = [name for name in names if name not in allowed]
    if unknown:
        raise ValueError(
            f"unknown {kind} {', '.join(map(repr, unknown))}; choose from {', '.join(allowed)}"
        )
