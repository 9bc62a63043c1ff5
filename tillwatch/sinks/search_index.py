"""Elasticsearch sink that mirrors published documents for dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchIndex:
    """Writer for an Elasticsearch cluster. Requires the Elasticsearch Spark connector on the classpath.

    :param nodes: comma-separated ``host:port`` pairs.
    :param options: additional ``es.*`` connector settings.
    """

    nodes: str
    options: Mapping[str, str] = field(default_factory=dict)

    def put(
        self, documents: DataFrame, resource: str, id_columns: Sequence[str]
    ) -> None:
        """Index documents with a hash of ``id_columns`` as the document ID, so writes are idempotent.

        ``resource`` is the index name and may contain a column placeholder, as in ``today_reg-{day}``.
        """
        document_id = F.sha2(F.to_json(F.struct(*id_columns)), 256)
        options = {
            "es.nodes": self.nodes,
            "es.mapping.id": "document_id",
            **self.options,
        }
        documents.withColumn("document_id", document_id).write.options(**options).save(
            resource, "es", "append"
        )
