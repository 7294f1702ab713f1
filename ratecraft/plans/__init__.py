"""Jobs over a data folder: the loan analysis, CSV intake and the risk model."""
