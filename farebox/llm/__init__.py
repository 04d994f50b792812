"""Operations for preparing language-model training text: de-duplication,
decontamination, language and toxicity scores, secret and license scans,
nearest neighbours, URL filtering and corpus mixing."""
