"""lendscope: loan-default scoring and model monitoring as Spark DataFrame jobs.

Subpackages:

- ``sources``   readers and writers: applicant tables, raw intake lines, JSON scoring
                bodies, deployed model tables, result sinks.
- ``functions`` column expressions shared by every job (derived features, validation
                rules, finiteness tests, p-values).
- ``operators`` DataFrame -> DataFrame building blocks: encoding and scaling, splits,
                metrics and curves, drift tests, data-quality profiles, scorecards,
                attributions, MLlib training.
- ``plans``     end-to-end jobs that read a data folder and compose operators.
- ``streaming`` Structured Streaming versions of scoring and drift monitoring.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value inside Spark task closures.

    Arrow-batch tasks (tree scoring, attributions, p-values) then run on executors that do
    not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
