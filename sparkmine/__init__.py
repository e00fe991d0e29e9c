"""sparkmine: listening analytics, exact decision trees and image classification on Spark.

Every operator takes and returns DataFrames. The listening operators group by a
listener key (``by``, default ``("listener_id",)``) so that one job serves all
listeners at once; the model operators keep only model-sized state on the driver.
"""

__all__ = ["session"]
