"""fiscalflow: Spark-native processing of yearly public-budget releases.

Each yearly release repeats the whole history of the federal account
database in a wide sheet (one column per fiscal year). The package lines up
the differing sheet layouts, reshapes them into one long fact table,
classifies each row and converts amounts to constant dollars, all as lazy
DataFrame plans that Catalyst optimises.

Subpackages:

- ``functions``: column expressions (number parsing, code padding, header
  cleaning, release tags).
- ``sources``: reading landed tables, CSV and spreadsheet files; writing
  dated CSV snapshots.
- ``operators``: table-level steps (landing resolution, header layouts,
  unpivoting, price tables, lookups and labels).
- ``plans``: end-to-end jobs and reports built from the operators.
- ``streaming``: Structured Streaming and incremental upkeep of the
  history as landings arrive.
"""

__version__ = "0.1.0"
