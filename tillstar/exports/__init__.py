"""Export the six marts for document, key-value, wide-column and graph stores."""
