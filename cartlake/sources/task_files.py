"""File access for Python code running in Spark tasks.

Executor-side Python cannot call Hadoop, so it opens the same paths with PyArrow. The session's storage settings are
serialized with the task and mapped to PyArrow options here, so storage only needs to be configured once, in Spark.
"""

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyarrow import NativeFile, fs

# Hadoop config key suffixes mapped to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_AZURE_OPTIONS = {
    "account.key": "account_key",
    "sas.fixed.token": "sas_token",
    "account.oauth2.client.id": "client_id",
    "account.oauth2.client.secret": "client_secret",
    "account.oauth2.client.endpoint": "tenant_id",
}

SETTING_PREFIXES = (
    *(f"fs.s3a.{suffix}" for suffix in (*_S3_OPTIONS, "bucket.")),
    *(f"fs.azure.{suffix}" for suffix in _AZURE_OPTIONS),
    "fs.viewfs.mounttable.",
    "dfs.nameservices",
    "dfs.ha.namenodes.",
    "dfs.namenode.rpc-address.",
    "dfs.client.failover.proxy.provider.",
)


@dataclass(frozen=True)
class TaskFileSystem:
    """Opens fully qualified Hadoop paths with PyArrow, using the given Hadoop settings."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a location to a PyArrow file system and a path within it."""
        if location.startswith("file:"):
            return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip(
                "/"
            )
        scheme, _, rest = location.partition("://")
        authority, _, path = rest.partition("/")
        if scheme in ("s3", "s3a", "s3n"):
            return (
                fs.S3FileSystem(
                    **self._options(
                        _S3_OPTIONS, "fs.s3a.{}", f"fs.s3a.bucket.{authority}.{{}}"
                    )
                ),
                rest,
            )
        if scheme in ("abfs", "abfss", "wasb", "wasbs"):
            container, _, host = authority.partition("@")
            return self._azure(host), f"{container}/{path}"
        if scheme == "gs":
            return fs.GcsFileSystem(), rest
        if scheme == "viewfs" and (target := self._mounted(authority, f"/{path}")):
            return self.locate(target)
        return (
            fs.HadoopFileSystem(
                f"{scheme}://{authority}", 0, extra_conf=dict(self.settings)
            ),
            f"/{path}",
        )

    def open(self, location: str) -> NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self.locate(location)
        return filesystem.open_input_file(path)

    def open_uri(self, uri: str) -> NativeFile:
        """Open a file from a percent-encoded URI, as reported by Spark scans."""
        return self.open(unquote(uri))

    @contextmanager
    def create(self, location: str) -> Iterator[NativeFile]:
        """Write to a temporary file and rename it on success, so retried or duplicate task attempts are safe."""
        filesystem, path = self.locate(location)
        parent_dir = posixpath.dirname(path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
        filesystem.create_dir(parent_dir)
        writer = filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        )
        try:
            with writer:
                yield writer
        except Exception:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, path)

    def _options(
        self,
        option_map: Mapping[str, str],
        default_template: str,
        override_template: str,
    ) -> dict[str, str]:
        resolved = {
            option: self.settings.get(override_template.format(suffix))
            or self.settings.get(default_template.format(suffix))
            for suffix, option in option_map.items()
        }
        return {option: value for option, value in resolved.items() if value}

    def _azure(self, host: str) -> fs.FileSystem:
        options = self._options(_AZURE_OPTIONS, "fs.azure.{}", f"fs.azure.{{}}.{host}")
        if "tenant_id" in options:
            # Extract the tenant ID from Hadoop's token endpoint, https://<host>/<tenant>/oauth2/token.
            options["tenant_id"] = options["tenant_id"].split("/")[3]
        return fs.AzureFileSystem(host.partition(".")[0], **options)

    def _mounted(self, mount_table: str, path: str) -> str | None:
        prefix = f"fs.viewfs.mounttable.{mount_table or 'default'}.link."
        for key, target in self.settings.items():
            mount_point = key.removeprefix(prefix)
            if mount_point != key and f"{path}/".startswith(f"{mount_point}/"):
                return target + path.removeprefix(mount_point)
        return None
