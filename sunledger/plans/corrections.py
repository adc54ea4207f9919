"""Correct catalog errors detected in the readings and update the stored tables to match."""

from pyspark.sql import DataFrame

from sunledger.operators import discovery, energy
from sunledger.plans import ingest
from sunledger.plans.aggregates import invalidate_fingerprint
from sunledger.plans.build import BuildFolder
from sunledger.session import small_tasks, task_count
from sunledger.sources.inputs import Inputs


def correct_swapped_files(inputs: Inputs, built: BuildFolder) -> DataFrame:
    """Detect sites whose file ids are swapped, correct the ids and reload those sites.

    The store must have been loaded from the catalog in ``inputs``. That catalog is not modified: the
    corrected copy is written as the ``corrected_sites`` report and returned. The annual totals are
    recomputed.
    """
    readings = built.store.read()
    swapped_sites = discovery.detect_swapped_sites(readings)
    with small_tasks(inputs.spark, task_count(readings)):
        corrected_sites = built.reports.write(
            "corrected_sites", discovery.swap_file_ids(inputs.sites(), swapped_sites)
        )
    changed_sites = corrected_sites.filter("swapped")
    if not changed_sites.isEmpty():
        invalidate_fingerprint(built.aggregates)
        exports = inputs.exports()
        ingest.load_exports(
            ingest.find_sources(changed_sites, exports), exports, built.store
        )
    readings = built.store.read()
    with small_tasks(inputs.spark, task_count(readings)):
        built.aggregates.write("annual_energy", energy.annual_energy(readings))
    return corrected_sites
