-- uses: digest_order
SELECT sk_id_curr, target, if(place <= round(class_size / 5), 'holdout', 'train') AS split_name FROM digest_order
