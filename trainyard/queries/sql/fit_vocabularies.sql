SELECT * FROM $train_vocabularies
