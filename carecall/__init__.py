"""carecall: follow-up of chronic-care patients who miss a visit, as Spark jobs.

The package turns tracker tables (events, enrollments, patients, patient
attributes) and their change feed into the follow-up facts a programme needs:
which overdue visit a phone call belongs to and which call date it keeps, which
call brought a patient back to a visit, each patient's status from removal
calls, and a working list of who is due, overdue or already called.

Every job is a DataFrame plan built from Spark's own operators, so the same
rules serve a historical backfill and an incremental (streaming) update.
"""

from carecall.config import ProgramConfig, DEFAULT_CONFIG

__all__ = ["ProgramConfig", "DEFAULT_CONFIG"]
