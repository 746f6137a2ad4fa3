-- uses: predict_requests
SELECT * FROM predict_requests
