"""Hash and encrypt PII columns before customer records leave the source system."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
)

from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table

PROTECTED_CUSTOMERS = Table("silver", "customers_protected")
# Maps each encrypted field's short name to its plaintext column.
ENCRYPTED_FIELDS = {"name": "customer_name", "phone": "contact_phone"}
# For demo runs only. Hashes with a public salt are vulnerable to dictionary attacks.
DEMO_SALT = "demo-salt"


@dataclass(frozen=True)
class Secrets:
    """Caller-supplied AES key (16, 24 or 32 bytes) and hashing salt. Neither is persisted."""

    key: bytes = field(repr=False)
    salt: str = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.key) not in (16, 24, 32):
            raise ValueError("an AES key has 16, 24 or 32 bytes")


def protect_contacts(customers: DataFrame, keys: Secrets) -> DataFrame:
    """Replace the email address with a salted hash usable as a join key, and encrypt name and phone.

    AES-GCM uses a new nonce for each value, so equal plaintexts produce different ciphertexts. Associated
    data binds each ciphertext to its field and customer, so decryption fails for any other field or customer.
    """
    key, salt = (
        _secret_subquery(customers.sparkSession, value)
        for value in (keys.key, keys.salt)
    )
    encrypted_columns = {
        f"{name}_cipher": aes_encrypt(
            col(column), key, lit("GCM"), aad=_associated_data(name)
        )
        for name, column in ENCRYPTED_FIELDS.items()
    }
    protected = customers.withColumns(
        {"email_hash": sha2(concat(salt, "contact_email"), 256), **encrypted_columns}
    )
    return protected.drop("contact_email", *ENCRYPTED_FIELDS.values())


def decrypt_contacts(protected: DataFrame, keys: Secrets) -> DataFrame:
    """Add decrypted `restored_name` and `restored_phone`. A wrong key or tampered ciphertext fails the job."""
    key = _secret_subquery(protected.sparkSession, keys.key)

    def decrypt(name: str) -> Column:
        return aes_decrypt(
            col(f"{name}_cipher"), key, lit("GCM"), aad=_associated_data(name)
        ).cast("string")

    return protected.withColumns(
        {f"restored_{name}": decrypt(name) for name in ENCRYPTED_FIELDS}
    )


def encrypt_columns(
    customers: DataFrame, columns: Sequence[str], keys: Secrets
) -> DataFrame:
    """Replace the given string columns with their AES-GCM ciphertexts, preserving nulls."""
    key = _secret_subquery(customers.sparkSession, keys.key)
    return customers.withColumns(
        {
            name: aes_encrypt(name, key, lit("GCM"), aad=_associated_data(name))
            for name in columns
        }
    )


def decrypt_columns(
    customers: DataFrame, columns: Sequence[str], keys: Secrets
) -> DataFrame:
    """Decrypt the output of `encrypt_columns`. A wrong key or tampered ciphertext fails the job."""
    key = _secret_subquery(customers.sparkSession, keys.key)
    decrypted = {
        name: aes_decrypt(name, key, lit("GCM"), aad=_associated_data(name)).cast(
            "string"
        )
        for name in columns
    }
    return customers.withColumns(decrypted)


def _associated_data(field_name: str) -> Column:
    return concat_ws(":", lit(field_name), "customer_id")


def _secret_subquery(spark: SparkSession, value: bytes | str) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and therefore event logs."""
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()


def encrypt_customer_contacts(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    keys: Secrets | None = None,
) -> DataFrame:
    """Write customers without plaintext contact details, then decrypt the stored values as a round-trip check.

    Without `keys`, this runs as a demo in a sandbox, using a random key that is then discarded.
    """
    if lake and not keys:
        raise ValueError(
            "pass your own keys: a table written with a random key could never be decrypted"
        )
    keys = keys or Secrets(secrets.token_bytes(32), DEMO_SALT)
    protected = protect_contacts(read_table(spark, data_dir, "customers"), keys)
    stored = (lake or Lakehouse.sandbox(spark)).overwrite(
        PROTECTED_CUSTOMERS, protected
    )
    return decrypt_contacts(
        stored.select("customer_id", "email_hash", "name_cipher", "phone_cipher"), keys
    )
