"""Link analysis across clients, cards and terminals for fraud detection."""
