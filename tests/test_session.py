"""Where jobs put shared files, and how Python workers get the package."""

import paddock.session as session
from paddock.operators.laps import race_lap_summary_core


class _Context:
    """Stand-in for a cluster's context that records shipped archives."""

    applicationId = "cluster-app"
    master = "spark://head:7077"

    def __init__(self):
        self.shipped = []

    def addPyFile(self, path):
        with open(path, "rb") as f:
            self.shipped.append(f.read(2))

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, settings):
        self.sparkContext = _Context()
        self.conf = self
        self.settings = settings

    def get(self, key, default=None):
        return self.settings.get(key, default)


def test_package_ships_from_the_driver_with_any_checkpoint_folder():
    for settings in ({}, {"spark.checkpoint.dir": "hdfs://nn/ck"}):
        session._SHIPPED.clear()
        cluster = _Session(settings)
        session.ship_package(cluster)
        session.ship_package(cluster)
        assert cluster.sparkContext.shipped == [b"PK"]
    session._SHIPPED.clear()


def test_work_folder_keeps_the_scheme():
    cluster = _Session({"spark.checkpoint.dir": "hdfs://nn/ck/"})
    assert session.work_dir(cluster, "models", "a") == "hdfs://nn/ck/models/a"
