"""Programme constants: stage, element and attribute identifiers and fixed rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ProgramConfig:
    """Identifiers and fixed values of one tracker programme.

    Stages and attributes are named by their uid; jobs resolve them to ids
    through the `program_stages` and `tracked_attributes` tables, so an unknown
    uid matches nothing.
    """

    # Stage uids: the clinic visit and the follow-up phone call.
    visit_stage_uid: str = "Vb7nQe2RtLk"
    call_stage_uid: str = "Cr4mZp8WsYd"
    # Data-element uids inside the event payload.
    first_call_element: str = "Fc6dLq2NzKe"
    call_result_element: str = "Cq7rTy4BsMw"
    removal_reason_element: str = "Rm3pXv9GjHa"
    systolic_element: str = "Sy2bNk5WqPe"
    diastolic_element: str = "Dy8cMf1ZtLo"
    # Patient-attribute uids: patient status and working-list state.
    patient_status_attribute_uid: str = "Ps3tUw7YbNa"
    working_list_attribute_uid: str = "Wl5gHc1MxVr"
    # Event statuses.
    open_statuses: tuple[str, ...] = ("SCHEDULE", "OVERDUE")
    attended_statuses: tuple[str, ...] = ("ACTIVE", "COMPLETED")
    scheduled_status: str = "SCHEDULE"
    overdue_status: str = "OVERDUE"
    # The call result that takes a patient off the overdue list.
    removal_result: str = "REMOVE_FROM_OVERDUE"
    # Removal reasons and the patient status each implies; other reasons change nothing.
    died_reasons: tuple[str, ...] = ("DIED",)
    transfer_reasons: tuple[str, ...] = (
        "TRANSFERRED_TO_PRIVATE_PRACTITIONER",
        "TRANSFERRED_TO_ANOTHER_FACILITY",
        "MOVED",
    )
    died_status: str = "DIED"
    transfer_status: str = "TRANSFER"
    # Working-list states.
    overdue_pending_call: str = "OVERDUE_PENDING_CALL"
    upcoming_visit: str = "UPCOMING_VISIT"
    called: str = "CALLED"
    # Writer tag stored on attribute rows the jobs write.
    writer: str = "trigger"
    # How far past "now" a due time still counts as past due.
    look_ahead: dt.timedelta = dt.timedelta(hours=2)


DEFAULT_CONFIG = ProgramConfig()
