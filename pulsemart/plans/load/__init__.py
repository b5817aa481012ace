"""Jobs that build the warehouse from the flat extract and the catalogs."""

from pulsemart.plans.load.catalogs import load_catalogs
from pulsemart.plans.load.increment import load_extract_increment
from pulsemart.plans.load.ingest import ingest_extract_files, ingest_files_strict
from pulsemart.plans.load.labels import standardize_extract_labels
from pulsemart.plans.load.members import (
    build_members,
    merge_new_members,
    resolve_member_ids,
)
from pulsemart.plans.load.rebuild import extract_to_reports, warehouse_rebuild
from pulsemart.plans.load.sessions import (
    build_sessions,
    load_rejects,
    load_remap_impact,
)

__all__ = [
    "build_members",
    "build_sessions",
    "extract_to_reports",
    "ingest_extract_files",
    "ingest_files_strict",
    "load_catalogs",
    "load_extract_increment",
    "load_rejects",
    "load_remap_impact",
    "merge_new_members",
    "resolve_member_ids",
    "standardize_extract_labels",
    "warehouse_rebuild",
]
