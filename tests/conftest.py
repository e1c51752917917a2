import os
import subprocess
import tempfile

import pytest

from buildledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="buildledger-test-ckpt-"))
    from buildledger.session import ensure_conf
    ensure_conf(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="buildledger-test-")


def mint_key_pair(folder: str, name: str):
    """A throwaway RSA key and self-signed certificate, made up for the test."""
    from buildledger.sources.keys import SigningKey
    key, cert = os.path.join(folder, f"{name}.key.pem"), os.path.join(folder, f"{name}.cert.pem")
    subprocess.run(["openssl", "req", "-x509", "-newkey", "rsa:2048", "-nodes", "-keyout", key, "-out", cert,
                    "-days", "2", "-subj", f"/CN={name}"], check=True, capture_output=True)
    return SigningKey.from_files(name, cert, key)


@pytest.fixture(scope="session")
def key_pairs():
    folder = tempfile.mkdtemp(prefix="buildledger-test-keys-")
    return {name: mint_key_pair(folder, name) for name in ["key-new", "key-old", "key-foreign"]}
