"""airgrid: Spark-native analytics for networks of air-quality sensors.

Raw feed archives and pushed measurements become clean hourly readings, and the
readings are analysed with composable DataFrame operators: threshold
violations, daily and seasonal profiles, spectral cycle detection, principal
components, tail statistics, kernel densities, histograms and regional
comparisons.  Every operator takes and returns a DataFrame and runs for all
stations at once.
"""

__version__ = "0.1.0"
