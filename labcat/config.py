"""Site constants, kept as parameters rather than literals inside operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CatalogConfig:
    # Bucket that holds computed results whose asset names no bucket of its own.
    default_bucket: str = "lab-results"
    # Folder of per-subject behaviour task data; training-only sessions point here.
    behavior_repo: str = "s3://lab-scratch/behavior-task/Data"
    # Network share of raw recordings and its cloud mirror.
    local_root: str = "//lab-share/recordings/"
    mirror_root: str = "s3://lab-mirror/recordings/"
    # Annotation trees in two layouts.
    tissuecyte_root: str = "s3://lab-scratch/ccf-annotations/tissuecyte"
    ibl_root: str = "s3://lab-scratch/ccf-annotations/ibl"
    # Cached session components.
    cache_root: str = "s3://lab-scratch/session-caches"
    # Sessions exported as NWB files.
    nwb_root: str = "s3://lab-scratch/nwb"
    # Project given to sessions that only the training sheets know.
    default_project: str = "DynamicRouting"
    # Sheet folders of the two training workbook sources and the tracking sheet.
    training_prefix: str = "sheets/training/"
    training_nsb_prefix: str = "sheets/training_nsb/"
    tracking_prefix: str = "sheets/tracking/"
    tracking_sheet: str = "ephys_tracking"
    tracking_manifest: str = "tracked_sessions.yaml"  # manifest file that imported recordings go to
    tracking_source_prefix: str = "//lab-share/recordings/DynamicRouting/DRpilot_"
    # Derived processes whose outputs are found by name.
    processes: tuple[str, ...] = (
        "dlc_eye", "dlc_side", "dlc_face", "facemap",
        "GammaEncoding", "LPFaceParts", "LFP_Subsampled",
    )
    # Subject folder names containing any of these are not subjects.
    denied_folder_tokens: tuple[str, ...] = (
        "test", "366122", "000000", "555555", "retired", "sound",
    )
    # Sorter whose outputs count as spike sorting results.
    sorter: str = "kilosort2_5"
    # Sorting runs in this half-open UTC window used a bad container image.
    bad_sorting_windows: tuple[tuple[dt.datetime, dt.datetime], ...] = (
        (dt.datetime(2024, 3, 12), dt.datetime(2024, 3, 20)),
    )
    # Implant name to drawing id of its shield.
    implant_drawings: tuple[tuple[str, str], ...] = (
        ("2002", "0283-200-002"),
        ("2005", "0283-200-005"),
        ("2006", "0283-200-006"),
    )
    # Cached components; the Zarr ones and those without a per-session form.
    components: tuple[str, ...] = (
        "session", "subject", "epochs", "trials", "performance",
        "vis_rf_mapping", "aud_rf_mapping", "optotagging", "invalid_times",
        "devices", "electrode_groups", "electrodes", "units",
        "spike_amplitudes", "spike_times", "licks", "running_speed",
    )
    zarr_components: tuple[str, ...] = ("spike_times", "licks", "running_speed")
    consolidated_only_components: tuple[str, ...] = ("licks", "running_speed")
    # Output tags and metadata of newly published result assets.
    result_tags: tuple[str, ...] = ("derived", "ephys", "results")
    result_metadata: tuple[tuple[str, str], ...] = (
        ("data level", "derived data"),
        ("experiment type", "ecephys"),
        ("modality", "Extracellular electrophysiology"),
    )


DEFAULT_CONFIG = CatalogConfig()
