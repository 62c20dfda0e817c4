"""The six exported CRM entities and their declared shapes.

Five object entities share one envelope around an open-ended ``properties``
object. Engagements are activity records made of five JSON documents; their
bronze table keeps a declared list of fields from two of them.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, StringType, StructField, StructType

OBJECT_ENTITIES = ("communications", "companies", "contacts", "deals", "users")
ENGAGEMENTS = "engagements"
ALL_ENTITIES = OBJECT_ENTITIES + (ENGAGEMENTS,)

# Top-level folder of the export tree below the landing root.
EXPORT_FOLDER = "crm"

# Envelope of an object record, in stored column order.
ENVELOPE_COLUMNS = ("id", "properties", "createdAt", "updatedAt", "archived", "filename")

# Landed envelope as text: properties and times stay unparsed.
LANDED_ENVELOPE_SCHEMA = StructType([
    StructField("id", StringType(), True),
    StructField("properties", StringType(), True),
    StructField("createdAt", StringType(), True),
    StructField("updatedAt", StringType(), True),
    StructField("archived", BooleanType(), True),
])

# Top-level parts of an engagement record, each kept as JSON text in raw.
ENGAGEMENT_PARTS = ("engagement", "associations", "attachments", "scheduledTasks", "metadata")

# Declared engagement fields kept by bronze: (name, type) in output order.
ENGAGEMENT_FIELDS = (
    ("id", "bigint"), ("portalId", "bigint"), ("active", "boolean"), ("createdAt", "bigint"),
    ("lastUpdated", "bigint"), ("createdBy", "bigint"), ("modifiedBy", "bigint"), ("ownerId", "bigint"),
    ("type", "string"), ("uid", "string"), ("timestamp", "bigint"), ("allAccessibleTeamIds", "json"),
    ("bodyPreview", "string"), ("queueMembershipIds", "json"), ("bodyPreviewIsTruncated", "boolean"),
    ("bodyPreviewHtml", "string"),
)
# Top-level parts passed through unchanged, between the two field groups.
ENGAGEMENT_PASSTHROUGH = ("associations", "attachments", "scheduledTasks")
# Declared metadata fields kept by bronze: (name, type) in output order.
METADATA_FIELDS = (
    ("startTime", "bigint"), ("endTime", "bigint"), ("title", "string"), ("body", "string"),
    ("externalUrl", "string"), ("location", "string"), ("source", "string"), ("sourceId", "string"),
    ("preMeetingProspectReminders", "json"), ("iCalUid", "string"), ("attendeeOwnerIds", "json"),
    ("guestEmails", "json"), ("videoConferenceUrl", "string"),
)

# Owner id of the integration account that sends automated email sequences.
INTEGRATION_OWNER_ID = 90000000001


def check_entity(entity: str, allowed=ALL_ENTITIES) -> str:
    if entity not in allowed:
        raise ValueError(f"unknown entity {entity!r}; expected one of {', '.join(allowed)}")
    return entity


def entity_folder(root: str, entity: str) -> str:
    """Folder holding one entity's exports below the landing root."""
    return f"{root.rstrip('/')}/{EXPORT_FOLDER}/{entity}"
