"""Output folder resolution for jobs that write tables."""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from liftlab.scratch import get_scratch_folder
from liftlab.sources.files import Location

# Bump this whenever the table layout changes, so that folders with an older layout are rejected instead of misread.
_LAYOUT_VERSION = "layout-2"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job: str, *job_params: object
) -> str:
    """Return the ``output`` folder if given, otherwise a new path in the shared scratch space.

    On first use, a marker file binds ``output`` to the ``job`` and to the ``job_params`` that its stored rows depend
    on. Reusing it with another job or other parameters raises ``FileExistsError``, to avoid mixing incompatible rows.
    """
    if not output:
        return f"{get_scratch_folder(spark)}/{job}-{uuid.uuid4().hex}"
    marker_dir = Location(spark, output) / "_owner"
    owner = " ".join(map(str, [job, *job_params, _LAYOUT_VERSION]))
    existing_owners = [unquote(name) for name in marker_dir.names()]
    if not existing_owners:
        (marker_dir / quote(owner, safe="")).touch()
    elif existing_owners != [owner]:
        raise FileExistsError(
            f"{output} holds the tables of '{existing_owners[0]}'; choose another folder for '{owner}'"
        )
    return output
