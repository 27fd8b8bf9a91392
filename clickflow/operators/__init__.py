"""DataFrame operators: logs, dictionaries, encoding, features, reports and models."""
