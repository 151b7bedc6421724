-- uses: installment_features
SELECT * FROM installment_features
