"""Resolved identifiers shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from carecall.config import DEFAULT_CONFIG, ProgramConfig
from carecall.sources.tables import TrackerTables, resolve_id


@dataclass(frozen=True)
class ProgramIds:
    """Stage and attribute ids of the configured uids (None when a uid is unknown)."""

    visit_stage: int | None
    call_stage: int | None
    patient_status: int | None
    working_list: int | None


def program_ids(tables: TrackerTables, cfg: ProgramConfig = DEFAULT_CONFIG) -> ProgramIds:
    return ProgramIds(
        visit_stage=resolve_id(tables.stages, cfg.visit_stage_uid, "stage_id"),
        call_stage=resolve_id(tables.stages, cfg.call_stage_uid, "stage_id"),
        patient_status=resolve_id(tables.attributes, cfg.patient_status_attribute_uid, "attribute_id"),
        working_list=resolve_id(tables.attributes, cfg.working_list_attribute_uid, "attribute_id"),
    )
