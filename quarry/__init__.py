"""quarry: Spark-native jobs for cleaning, summarising, testing and modelling
forum, page-view, log, weather, sensor, GPS and colour data."""

__version__ = "0.1.0"
